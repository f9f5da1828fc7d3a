"""Extract the main text from a DataFrame of HTML pages using a block labeller."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.llm.columns import with_arrow_columns
from tallyward.llm.extraction.features import Features
from tallyward.llm.extraction.leaves import parse_leaves, text_of
from tallyward.llm.extraction.network import BlockLabeller


def extract_main_text(pages_df: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Add the article ``text`` of each page's ``html``, plus ``n_blocks`` (found) and ``n_main_blocks`` (kept).

    Scripts, styles and markup are always stripped. The labeller then separates article blocks from boilerplate: menus,
    headers, footers, sidebars, notices, ads, forms and comments. HTML entities are decoded, whitespace is collapsed,
    and the blocks are joined with a single space in document order.

    A null or empty page yields empty text. Malformed HTML is parsed on a best-effort basis, and pages are never
    truncated. Duplicate rows get identical results. Other columns pass through, except that any with the same name as
    an output column are overwritten. No shuffle is required, and an empty input returns an empty DataFrame.
    """

    def extract_batch(html_batch: pa.Array) -> list[pa.Array]:
        parsed_pages = [
            parse_leaves(page.decode(errors="replace"))
            for page in html_batch.fill_null(b"").to_pylist()
        ]
        features = Features.of(parsed_pages)
        main_text_masks = np.split(labeller.scores(features) > 0, features.bounds[1:-1])
        block_counts = [
            pa.array(map(count_fn, main_text_masks), pa.int32())
            for count_fn in (len, np.count_nonzero)
        ]
        return [
            pa.array(map(text_of, parsed_pages, main_text_masks), pa.string()),
            *block_counts,
        ]

    html_bytes = F.col("html").cast("string").cast("binary")
    return with_arrow_columns(
        pages_df,
        html_bytes,
        lambda: extract_batch,
        "text string, n_blocks int, n_main_blocks int",
    )
