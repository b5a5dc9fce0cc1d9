"""VCF INFO field parsing. For duplicate keys, the last entry takes precedence."""

import re
from collections.abc import Iterable

from locusflow.functions.text import let, quote, split_or_empty


def info_lookup(info: str, key: str) -> str:
    """Look up a key given as a SQL expression. Absent keys and flags give an empty string."""
    # Append an equals sign to every entry so that flags match like keys with empty values.
    entries = f"replace(concat(';', {info}, ';'), ';', '=;')"
    after_key = f"substring_index({entries}, concat(';', {key}, '='), -1)"
    return f"substring_index(substring_index({after_key}, '=;', 1), ';', 1)"


def info_value(info: str, key: str) -> str:
    """Look up a literal key with ``info_lookup``."""
    return info_lookup(info, quote(key))


def info_list(info: str, key: str) -> str:
    """Return a key's comma-separated values as an array."""
    return f"split({info_value(info, key)}, ',')"


def has_info_flag(info: str, key: str) -> str:
    """Check whether INFO contains the key. Never returns null."""
    pattern = rf"(?:\A|;){re.escape(key)}(?:[=;]|\z)"
    return f"coalesce({info} RLIKE {quote(pattern)}, false)"


def info_subset(info: str, keys: Iterable[str]) -> str:
    """Prune INFO to the given keys.

    Catalogue records contain kilobytes of INFO. Pruning it in one pass reduces the cost of later
    lookups and of any shuffle in between.
    """
    pattern = rf";((?:{'|'.join(map(re.escape, keys))})(?:=[^;]*)?)(?=;|\z)"
    return (
        f"array_join(regexp_extract_all(concat(';', {info}), {quote(pattern)}, 1), ';')"
    )


def info_entries(info: str) -> str:
    """Return all entries (``key=value`` or flag), deduplicated and sorted by key."""
    sorted_entries = f"""sort_array(transform(
        array_remove({split_or_empty(info, ";")}, ''),
        (entry, i) -> struct(substring_index(entry, '=', 1) AS key, -i AS age, entry AS entry)))"""
    deduplicated = "filter(entries, (e, i) -> NOT (e.key <=> get(entries, i - 1).key))"
    return let(f"{deduplicated}.entry", entries=sorted_entries)
