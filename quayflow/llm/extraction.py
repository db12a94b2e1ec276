"""Main text extraction for web pages, using per-host voting on container paths.

Scoring a page in isolation is unreliable: its comments may outscore a short article. Pages on a
host share templates, so the path that ranks first on most pages of a template is used for them all.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayflow.llm.page_outline import Outline
from quayflow.operators.skew import skew_aware_lookup
from quayflow.scratch import materialize

_MIN_VOTES = 2
_URL_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_PAGE_KEYS = ["host", "digest"]


def extract_main_text(
    pages: DataFrame, winning_paths: DataFrame | None = None
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` and the ``path`` of its container.

    The text excludes menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and comments. Character references are decoded, whitespace within a block is collapsed, and
    blocks are joined with newlines. ``winning_paths`` is the output of ``vote_on_paths`` and is
    computed from ``pages`` by default. Each page uses the highest-priority winning path of its host
    that it contains, falling back to its own top-ranked container if there is none.

    The fallback also applies when ``url`` is null or has no host. If ``html`` is null or has no
    main text, the text is empty and the path is null. Ties go to the first container. Duplicate
    rows are preserved, and ``page_id`` is only passed through.
    """
    votes = materialize(_build_path_votes(pages))
    winning_paths = (
        materialize(_select_winning_paths(votes))
        if winning_paths is None
        else winning_paths
    )

    @F.arrow_udf("path string, text string")
    def extract(htmls: pa.Array, paths: pa.Array) -> pa.Array:
        results = [
            Outline(html.as_py() or "").main_text(path.as_py())
            for html, path in zip(htmls, paths)
        ]
        return pa.array(results, pa.struct({"path": pa.string(), "text": pa.string()}))

    keyed_df = _with_page_keys(pages.select("page_id", "url", "html"))
    joined_df = skew_aware_lookup(
        keyed_df, materialize(_find_path_overrides(votes, winning_paths)), _PAGE_KEYS
    )
    extracted_df = joined_df.withColumn("found", extract("html", "path"))
    return extracted_df.select("page_id", "url", "found.text", "found.path")


def vote_on_paths(pages: DataFrame) -> DataFrame:
    """Return each winning tag-and-class ``path`` per ``host``, with ``votes`` and ``listings``.

    Each page lists all its containers and votes for the top-ranked one. A path wins if it gets at
    least two votes, and votes from at least half the pages that list it, so a host can have any
    number of templates, each with its own winner. Each path is also counted with its digits masked
    as ``#``, in case they are a page-specific id. Votes are pre-aggregated before the shuffle, so
    large hosts do not cause skew.
    """
    return _select_winning_paths(_build_path_votes(pages))


def _with_page_keys(pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract("url", _URL_HOST_PATTERN, 1))
    return pages.withColumns({"host": host, "digest": F.xxhash64("html")})


def _build_path_votes(pages: DataFrame) -> DataFrame:
    """Return one row per page and path hash. Paths are long, so only votes store the full path."""

    @F.arrow_udf("map<long, string>")
    def compute_votes(htmls: pa.Array) -> pa.Array:
        page_votes = [_get_page_votes(Outline(html.as_py() or "")) for html in htmls]
        return pa.array(page_votes, pa.map_(pa.int64(), pa.string()))

    keyed_df = _with_page_keys(pages.select("url", "html")).filter(F.col("host") != "")
    return keyed_df.select(
        *_PAGE_KEYS, F.explode(compute_votes("html")).alias("path_hash", "vote")
    )


def _get_page_votes(outline: Outline) -> list[tuple[int, str | None]]:
    ranked = outline.ranked()
    votes = {path: None for container in ranked for path in container.paths()}
    votes |= {
        path: path for top_container in ranked[:1] for path in top_container.paths()
    }
    return [
        (xxhash.xxh3_64_intdigest(path.encode()) >> 1, vote)
        for path, vote in votes.items()
    ]


def _select_winning_paths(votes: DataFrame) -> DataFrame:
    counts = votes.groupBy("host", "path_hash").agg(
        F.max("vote").alias("path"),
        F.count("vote").alias("votes"),
        F.count("*").alias("listings"),
    )
    return counts.filter(
        (F.col("votes") >= _MIN_VOTES) & (2 * F.col("votes") >= F.col("listings"))
    )


def _find_path_overrides(votes: DataFrame, winning_paths: DataFrame) -> DataFrame:
    """Return the winning ``path`` for pages that voted differently; the rest need no override.

    Exact paths take precedence over digit-masked ones, then the higher vote share wins.
    """
    vote_share = F.col("votes") / (F.col("listings") + 1)
    precedence = F.struct(F.col("path").contains("#"), -vote_share, "path", "vote")
    return (
        skew_aware_lookup(votes, winning_paths, ["host", "path_hash"], "inner")
        .groupBy(*_PAGE_KEYS)
        .agg(F.min(precedence).alias("winner"))
        .filter(F.isnull("winner.vote"))
        .select(*_PAGE_KEYS, "winner.path")
    )
