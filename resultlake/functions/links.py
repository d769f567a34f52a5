"""Resolve download links against the site root the way a browser does.

Absolute URLs pass through, ``//host`` takes the base scheme, a leading ``/``
replaces the path, anything else is relative to the base path, and ``.`` and
``..`` segments collapse.  The empty link gives the base itself.
"""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import Column
from pyspark.sql import functions as F

from resultlake.settings import BASE_URL


def _resolve_segments(segments: Column) -> Column:
    def step(acc, seg):
        return (
            F.when(seg == "..", F.when(F.size(acc) > 0, F.slice(acc, 1, F.size(acc) - 1)).otherwise(acc))
            .when(seg == ".", acc)
            .otherwise(F.concat(acc, F.array(seg)))
        )

    resolved = F.aggregate(segments, F.array().cast("array<string>"), step)
    last = F.element_at(segments, -1)
    resolved = F.when(last.isin(".", ".."), F.concat(resolved, F.array(F.lit("")))).otherwise(resolved)
    joined = F.array_join(resolved, "/")
    # With a host present the path always starts with "/" (".." above the root is dropped).
    return F.when(joined.startswith("/"), joined).otherwise(F.concat(F.lit("/"), joined))


def absolute_url(link: Column, base: str = BASE_URL) -> Column:
    has_host = link.rlike(r"^//[^/?#]")
    original = link
    # "//" with no host names no authority; what follows is an ordinary path.
    link = F.when(link.startswith("//") & ~has_host, F.substring(link, 3, 1 << 30)).otherwise(link)
    parts = urlsplit(base)
    origin = f"{parts.scheme}://{parts.netloc}"
    base_dirs = parts.path.split("/") or [""]
    if base_dirs[-1] != "":
        base_dirs = base_dirs[:-1]

    path = F.regexp_extract(link, r"^([^?#]*)", 1)
    rest = F.regexp_extract(link, r"^[^?#]*(.*)$", 1)
    pieces = F.split(path, "/")
    # A path relative to the base folder: empty segments in the middle are dropped.
    joined = F.concat(F.array(*[F.lit(s) for s in base_dirs]), pieces)
    n = F.size(joined)
    relative = F.concat(
        F.slice(joined, 1, 1),
        F.filter(F.slice(joined, 2, F.greatest(n - 2, F.lit(0))), lambda s: s != ""),
        F.slice(joined, n, 1),
    )
    segments = F.when(path.startswith("/"), pieces).otherwise(relative)
    base_path_only = F.lit(origin + (parts.path or "/"))
    # Plain absolute paths (no dot segments) need no segment resolution.
    plain = link.startswith("/") & ~link.startswith("//") & ~link.rlike(r"(^|/)\.\.?(/|$|[?#])")
    return (
        F.when(original.isNull(), F.lit(None).cast("string"))
        .when(original.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), original)
        .when(has_host, F.concat(F.lit(parts.scheme + ":"), original))
        .when(link == "", F.lit(base))
        .when(plain, F.concat(F.lit(origin), link))
        .when(path == "", F.concat(base_path_only, rest))
        .otherwise(F.concat(F.lit(origin), _resolve_segments(segments), rest))
    )
