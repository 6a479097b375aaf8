"""Reusable native column expressions.

These stay inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_list_tokens(c) -> Column:
    """Comma-joined id list -> trimmed, non-empty text elements (null stays null)."""
    parts = F.transform(F.split(col_of(c), ","), lambda x: F.trim(x))
    return F.filter(parts, lambda x: x != "")


def parse_id_list(c) -> Column:
    """Comma-joined id list -> array<bigint>, order and repeats kept.

    Elements are trimmed and empty ones dropped; an element that is not an
    integer becomes null (see ``id_list_is_valid``).
    """
    return F.transform(id_list_tokens(c), lambda x: x.try_cast("bigint"))


def id_list_is_valid(c) -> Column:
    """True when every non-empty element of the list is an integer (null lists are valid)."""
    return F.coalesce(
        F.forall(id_list_tokens(c), lambda x: x.try_cast("bigint").isNotNull()), F.lit(True))


def split_list_param(c) -> Column:
    """Text parameter 'a,b,c' -> array of exact elements, empty ones dropped."""
    return F.filter(F.split(col_of(c), ","), lambda x: x != "")


def half_up_ratio(count, total, places: int = 2) -> Column:
    """count / total rounded half-up on the exact fraction, as a double.

    Integer arithmetic avoids the binary-double error of rounding the quotient
    (29 / 200 gives 0.15, not 0.14).  Null when total is 0.
    """
    scale = 10 ** places
    num = col_of(count).cast("bigint") * (2 * scale) + col_of(total).cast("bigint")
    den = col_of(total).cast("bigint") * 2
    return F.when(col_of(total) > 0, F.floor(num / den).cast("double") / scale)


def whitespace_tokens(c) -> Column:
    """Split on runs of whitespace, dropping empty tokens; case kept."""
    return F.filter(F.split(col_of(c), r"\s+"), lambda x: x != "")


def md5_unit(seed, key) -> Column:
    """Deterministic uniform number in [0, 1) from md5('<seed>:<key>').

    The first 8 hex digits of the digest read as an unsigned 32-bit number,
    divided by 2^32.  Identical on every engine that has md5.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col_of(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def kv_get(packed, key: str, sep: str = "|") -> Column:
    """Value of ``key`` in a packed 'k=v|k=v' string; the first well-formed match wins.

    An entry counts only as exactly 'key=value' with one '=' and a non-empty
    value; 'k=' and 'k=a=b' give null.
    """
    parts = F.split(col_of(packed), "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep)
    hits = F.filter(parts, lambda p: (F.size(F.split(p, "=")) == 2)
                    & (F.split(p, "=")[0] == key) & (F.split(p, "=")[1] != ""))
    return F.get(F.transform(hits, lambda p: F.split(p, "=")[1]), 0)


def kv_set(packed, key: str, value, sep: str = "|") -> Column:
    """Replace the value of the first '``key``=...' entry; unchanged when the key is absent."""
    parts = F.split(col_of(packed), "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep)
    keys = F.transform(parts, lambda p: F.split(p, "=")[0])
    pos = F.array_position(keys, F.lit(key))
    new = F.transform(parts, lambda p, i: F.when(
        i + 1 == pos, F.concat(F.lit(key + "="), F.lit(value).cast("string"))).otherwise(p))
    return F.when(pos > 0, F.array_join(new, sep)).otherwise(col_of(packed))


def epoch_seconds_at(ts, zone: str) -> Column:
    """Epoch seconds of a wall-clock timestamp read at ``zone`` (session zone UTC)."""
    return F.unix_seconds(F.to_utc_timestamp(col_of(ts), zone))


def utc_date(time) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(time)) / 86_400).cast("int"))


def utc_hour(time) -> Column:
    """The UTC hour of a timestamp, whatever the session's time zone."""
    return F.floor(F.pmod(F.unix_seconds(col_of(time)), F.lit(86_400)) / 3600).cast("int")


def utc_minute(time) -> Column:
    """The UTC minute within the hour, whatever the session's time zone."""
    return F.floor(F.pmod(F.unix_seconds(col_of(time)), F.lit(3600)) / 60).cast("int")


def strict_true(c) -> Column:
    """True only for the text 'true' in any case; everything else (and null) is false."""
    return F.coalesce(F.lower(col_of(c)) == "true", F.lit(False))


def empty_to_null_double(c) -> Column:
    """Text to double; an empty or non-numeric value gives null."""
    return F.when(F.trim(col_of(c)) != "", col_of(c).try_cast("double"))
