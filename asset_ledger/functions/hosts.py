"""Workspace hosts and ids as the listing crawler uses them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HTTPS = "https://"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_host(url: Column | str) -> Column:
    """The host the crawler calls for a workspace URL.

    Null or empty gives null.  Otherwise ``https://`` is put in front unless
    the URL already starts with it (exact case), then every trailing ``/`` is
    removed.  Nothing else changes: no lower-casing, no trimming.
    """
    u = _col(url)
    with_scheme = F.when(u.startswith(HTTPS), u).otherwise(F.concat(F.lit(HTTPS), u))
    return F.when(u.isNull() | (u == ""), F.lit(None).cast("string")).otherwise(
        F.regexp_replace(with_scheme, "/+$", "")
    )


def workspace_id_long(text: Column | str) -> Column:
    """A workspace id text as a 64-bit integer; empty text gives null.

    Non-numeric text is an error under ANSI casts, as the ids are digits.
    """
    t = _col(text)
    return F.nullif(t, F.lit("")).cast("long")


def host_first_label(host: Column | str) -> Column:
    """Fallback workspace name: the text after ``//`` up to the first ``.``.

    ``unknown`` for a null or empty host.
    """
    h = _col(host)
    after = F.substring_index(F.substring_index(h, "//", -1), ".", 1)
    return F.when(h.isNull() | (h == ""), F.lit("unknown")).otherwise(after)
