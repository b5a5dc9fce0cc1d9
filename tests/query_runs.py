"""Cache query results so that each library query runs at most once per test session."""

from concurrent.futures import ThreadPoolExecutor

from locusflow.queries.index import all_queries

QUERIES = all_queries()


class QueryRuns:
    """Cache of query results as Arrow tables.

    Queries run concurrently because small queries spend most of their time waiting.
    """

    def __init__(self, spark, folder):
        self._run = lambda query_name: QUERIES[query_name](spark, folder).toArrow()
        self._pool = ThreadPoolExecutor(max_workers=4)
        self._started = {}

    def __enter__(self):
        return self

    def __exit__(self, *_):
        self._pool.shutdown(cancel_futures=True)

    def start(self, query_name):
        if query_name not in self._started:
            self._started[query_name] = self._pool.submit(self._run, query_name)
        return self._started[query_name]

    def __getitem__(self, query_name):
        return self.start(query_name).result()
