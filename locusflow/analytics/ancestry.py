"""Principal component analysis (PCA) of common alleles, to reveal ancestry and batch effects.

The genotype matrix is large in both dimensions: millions of markers by any number of samples. It
is therefore stored as a sparse table, and the block Lanczos method (Golub and Underwood 1977) finds
its top components with a few matrix products, each costing two joins and two aggregations. Only
matrices with at most ``_BLOCK_SIZE`` squared entries per iteration are collected to the driver.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from locusflow.analytics.common import SAMPLE_KEY
from locusflow.functions.contigs import is_autosome
from locusflow.functions.genotypes import is_carrier
from locusflow.functions.text import quote
from locusflow.operators.genotypes import explode_calls
from locusflow.operators.keyed import ALLELE_KEY, join_by_release
from locusflow.runtime.frames import derive, summarize, union_all
from locusflow.runtime.parallel import run_concurrently
from locusflow.runtime.scratch import materialize, write_and_read

_BLOCK_SIZE = 8
# A component has converged when its residual is at most this fraction of the largest eigenvalue.
_TOLERANCE = 0.03
# Directions with less than this fraction of a block's squared norm are treated as rounding error.
_EPSILON = 1e-9


def ancestry_components(
    cohort: DataFrame, markers_path: str, min_carrier_fraction: float = 0.05
) -> DataFrame:
    """Project each sample onto ``pc1`` and ``pc2`` of its release's centred genotype matrix.

    Markers are autosomal alleles carried by at least two samples and at least
    ``min_carrier_fraction`` of all samples. They are written to ``markers_path`` with their
    ``mean``, ``weight1`` and ``weight2`` so that new samples can be projected later. Both
    components are 0 if there are fewer than three samples or fewer than two markers.
    """
    is_autosomal_carrier = f"{is_autosome('chrom')} AND {is_carrier('zygosity')}"
    dosage = f"if({is_autosomal_carrier}, if(zygosity = 'hom_alt', 2, 1), 0)"
    calls = materialize(
        explode_calls(cohort).selectExpr(
            *SAMPLE_KEY, *ALLELE_KEY, f"{dosage} AS dosage"
        ),
        "dosages",
    )
    samples = materialize(
        calls.selectExpr("release", *SAMPLE_KEY).distinct(), "samples"
    )
    carrier_calls = calls.filter("dosage > 0")
    markers = materialize(
        _select_markers(carrier_calls, samples, min_carrier_fraction), "markers"
    )
    return _project_samples(
        samples,
        carrier_calls,
        write_and_read(_fit_marker_weights(carrier_calls, markers), markers_path),
    )


def _select_markers(
    carrier_calls: DataFrame, samples: DataFrame, min_carrier_fraction: float
) -> DataFrame:
    allele_counts = summarize(
        carrier_calls, ALLELE_KEY, n_carriers="count(*)", total="sum(dosage)"
    )
    return (
        join_by_release(
            allele_counts, summarize(samples, ["release"], n_samples="count(*)")
        )
        .filter(
            f"n_carriers >= 2 AND n_carriers >= {min_carrier_fraction!r}BD * n_samples"
        )
        .selectExpr(*ALLELE_KEY, "n_samples", "total / n_samples AS mean")
    )


def _fit_marker_weights(carrier_calls: DataFrame, markers: DataFrame) -> DataFrame:
    """Fit the marker weights (PCA loadings) independently for each release."""
    zero_weights = derive(markers, weight1="0D", weight2="0D")

    def fit_release(release: str, n_samples: int, n_markers: int) -> DataFrame:
        in_release = f"release = {quote(release)}"
        if n_samples < 3 or n_markers < 2:
            return zero_weights.filter(in_release)
        return _compute_top_eigenvectors(
            carrier_calls.filter(in_release), markers.filter(in_release)
        )

    shapes = summarize(
        markers, ["release", "n_samples"], n_markers="count(*)"
    ).collect()
    fitted_weights = run_concurrently(
        *(partial(fit_release, *shape) for shape in shapes)
    )
    return union_all(fitted_weights or [zero_weights]).drop("n_samples")


def _project_samples(
    samples: DataFrame, carrier_calls: DataFrame, weights: DataFrame
) -> DataFrame:
    """Score each sample as the weighted sum of its dosages minus that of the mean dosages."""
    weighted_sums = summarize(
        carrier_calls.join(weights, ALLELE_KEY),
        SAMPLE_KEY,
        **{f"sum{i}": f"sum(dosage * weight{i})" for i in (1, 2)},
    )
    offsets = summarize(
        weights,
        ["release"],
        n_markers="count(*)",
        **{f"offset{i}": f"sum(mean * weight{i})" for i in (1, 2)},
    )
    joined = join_by_release(
        samples.join(weighted_sums, SAMPLE_KEY, "left"), offsets, "left"
    ).fillna(0)
    return joined.selectExpr(
        "release",
        *SAMPLE_KEY,
        "n_markers",
        "sum1 - offset1 AS pc1",
        "sum2 - offset2 AS pc2",
    )


def _compute_top_eigenvectors(
    carrier_calls: DataFrame, markers: DataFrame
) -> DataFrame:
    """Add the top two eigenvectors of the marker covariance matrix as ``weight1`` and ``weight2``.

    In each marker's row, ``basis`` holds its entries of the orthonormal Lanczos vectors so far, and
    ``image`` holds its entries of the covariance matrix times the latest block. The next block is
    the part of the image orthogonal to the basis. The eigenvectors are computed from
    ``projected_cov``, the covariance projected onto the basis. Iteration stops when both have
    converged, at the latest when the image lies entirely in the span of the basis.
    """
    marker_hash = f"xxhash64({', '.join(ALLELE_KEY)})"
    matrix = materialize(
        carrier_calls.join(markers, ALLELE_KEY, "left_semi").selectExpr(
            f"xxhash64({', '.join(SAMPLE_KEY)}) AS sample",
            f"{marker_hash} AS marker",
            "dosage",
        ),
        "matrix",
    )
    random_init = ", ".join(
        f"xxhash64({i}, {marker_hash}) / 9e18D" for i in range(_BLOCK_SIZE)
    )
    state = derive(
        markers,
        marker=marker_hash,
        basis="CAST(array() AS ARRAY<DOUBLE>)",
        image=f"array({random_init})",
    )
    state, _, gram = _with_inner_products(state, 0, _BLOCK_SIZE)
    projected_cov = np.zeros((0, 0))
    overlap = np.zeros((0, _BLOCK_SIZE))
    orthonormalizer = _orthonormalizer(gram, np.trace(gram))

    while True:
        n_basis = len(projected_cov)
        block_size = orthonormalizer.shape[1]
        block = _vector_matrix_product(
            "concat(basis, image)",
            np.vstack([-overlap @ orthonormalizer, orthonormalizer]),
        )
        state = _with_covariance_product(derive(state, block=block), matrix, block_size)
        state, overlap, gram = _with_inner_products(
            state, n_basis + block_size, block_size
        )

        projected_cov = np.pad(projected_cov, (0, block_size))
        projected_cov[:, n_basis:] = overlap
        eigenvalues, eigenvectors = np.linalg.eigh(projected_cov, UPLO="U")
        top_vectors = eigenvectors[:, :-3:-1]
        residual_gram = gram - overlap.T @ overlap
        orthonormalizer = _orthonormalizer(residual_gram, np.trace(gram))
        squared_residuals = np.diag(
            top_vectors[n_basis:].T @ residual_gram @ top_vectors[n_basis:]
        )
        if (
            not orthonormalizer.size
            or squared_residuals.max() <= (_TOLERANCE * eigenvalues[-1]) ** 2
        ):
            break

    weighted = derive(state, weights=_vector_matrix_product("basis", top_vectors))
    return weighted.selectExpr(
        *markers.columns, "weights[0] AS weight1", "weights[1] AS weight2"
    )


def _with_covariance_product(
    state: DataFrame, matrix: DataFrame, block_size: int
) -> DataFrame:
    """Append ``block`` to ``basis`` and set ``image`` to the covariance matrix times ``block``."""
    column_indices = range(block_size)
    scores = summarize(
        matrix.join(state.selectExpr("marker", "block"), "marker"),
        ["sample"],
        scores=_array_expr([f"sum(dosage * block[{i}])" for i in column_indices]),
    )
    products = summarize(
        matrix.join(materialize(scores, "scores"), "sample"),
        ["marker"],
        product=_array_expr([f"sum(dosage * scores[{i}])" for i in column_indices]),
    )
    # Centring would make the sparse matrix dense, so subtract the mean term after multiplying.
    mean_scores = summarize(
        state,
        ["release"],
        centre=_array_expr([f"sum(mean * block[{i}])" for i in column_indices]),
    )
    return derive(
        join_by_release(state.join(products, "marker"), mean_scores),
        basis="concat(basis, block)",
        image="zip_with(product, centre, (p, c) -> p - n_samples * mean * c)",
    ).drop("block", "product", "centre")


def _with_inner_products(
    state: DataFrame, n_basis: int, block_size: int
) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Materialize ``state`` and return it with ``basis.T @ image`` and ``image.T @ image``."""
    state = materialize(state, "lanczos")
    product_rows = summarize(
        state.selectExpr("image", "posexplode(concat(basis, image)) AS (place, entry)"),
        ["place"],
        products=_array_expr([f"sum(entry * image[{i}])" for i in range(block_size)]),
    )
    products = np.array([row.products for row in sorted(product_rows.collect())])
    return state, products[:n_basis], products[n_basis:]


def _orthonormalizer(gram: np.ndarray, scale: float) -> np.ndarray:
    """Return the matrix that orthonormalizes a set of vectors, given their Gram matrix."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    is_nonzero = eigenvalues > _EPSILON * max(scale, 1.0)
    return eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])


def _vector_matrix_product(vector: str, coefficients: np.ndarray) -> str:
    """Build a SQL expression that multiplies an array column by a small matrix."""
    columns = _array_expr(
        [
            _array_expr([f"{value!r}D" for value in column])
            for column in coefficients.T.tolist()
        ]
    )
    return f"""transform({columns}, factors -> aggregate(
        zip_with({vector}, factors, (x, y) -> x * y), 0D, (total, term) -> total + term))"""


def _array_expr(elements: Sequence[str]) -> str:
    return f"array({', '.join(elements)})"
