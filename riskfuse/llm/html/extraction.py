"""Extract the main text of web pages by inducing a wrapper per host and applying it to that host's pages.

Induction uses every page but never collects a host's pages in one task, so a dominant host does not cause skew.
Wrappers are a separate table that can be saved and reused for later crawls.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfuse.llm.batches import sanitize_utf8
from riskfuse.llm.html.induction import build_host_wrappers
from riskfuse.llm.html.trees import parse_page
from riskfuse.llm.html.wrappers import Slot, extract_article_blocks
from riskfuse.operators.joins import join_lookup


def _extract_host() -> Column:
    host = F.regexp_extract(
        F.lower("url"), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1
    )
    return F.nullif(host, F.lit("")).alias("host")


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Induce one ``wrapper`` per ``host`` from the ``url`` and ``html`` of all pages. Duplicate pages count once."""
    return build_host_wrappers(
        pages.select(_extract_host(), "html").filter(F.col("host").isNotNull())
    )


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        encoded = batch["wrapper"].dictionary_encode(null_encoding="encode")
        wrappers = [
            wrapper_json and Slot.from_json(wrapper_json)
            for wrapper_json in encoded.dictionary.to_pylist()
        ]
        texts = (
            "\n\n".join(
                extract_article_blocks(parse_page(html.as_py()), wrappers[wrapper_idx])
            )
            for html, wrapper_idx in zip(batch["html"], encoded.indices.to_pylist())
        )
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Extract the article from each page's ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Removes boilerplate shared by a host's pages, along with variable content marked up as menus, headers,
    footers, sidebars, notices, ads, forms or comments. Character references are decoded, whitespace is
    collapsed within each block, and blocks are separated by a blank line. The text is empty if the page is
    null or has no article. Pages with no host, or whose host is missing from ``wrappers``, are processed
    without a wrapper. Duplicate pages count once during induction, but every input row produces an output
    row, including duplicates and rows with null ids.
    Long pages are not truncated, other columns are ignored, and empty input produces empty output.
    """
    wrappers = (
        induce_wrappers(pages)
        if wrappers is None
        else wrappers.select("host", "wrapper")
    )
    keyed_df = pages.select(
        F.col("page_id").cast("long"),
        "url",
        _extract_host(),
        sanitize_utf8("html").alias("html"),
    )
    joined_df = join_lookup(keyed_df, wrappers, ["host"], "left")
    extracted_df = joined_df.mapInArrow(
        _extract_text_batches, "page_id long, url string, text string"
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))
