"""Extract the main text of web pages by classifying blocks with a recurrent labeller.

The labeller needs no manual labels. It trains on a bounded sample of the crawl, weakly labelled
from semantic markup, and on synthetic pages generated from the sample's words. The sample is also
included with its semantic markup masked, so the model learns to use words and context as well.
Extraction processes every page in full and needs no shuffle.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossrun.llm.arrays import split_batches_by_bytes, lengths_to_offsets
from lossrun.llm.html_blocks import CONTENT, FURNITURE, Block, Page, parse_page
from lossrun.llm.html_features import extract_features
from lossrun.llm.html_layouts import generate_synthetic_page
from lossrun.llm.lstm import BlockLabeller
from lossrun.scale.sampling import bounded_sample

SAMPLE_PAGES = 256
SAMPLE_PAGE_BYTES = 256 * 2**10
SYNTHETIC_PAGES = 1200
TRAINING_STEPS = 400
BATCH_BYTES = 4 * 2**20


def fit_labeller(
    pages: DataFrame,
    sample_pages: int = SAMPLE_PAGES,
    sample_page_bytes: int = SAMPLE_PAGE_BYTES,
) -> BlockLabeller:
    """Train on at most ``sample_pages`` rows whose ``html`` has at most ``sample_page_bytes``."""
    eligible_df = pages.filter(F.octet_length("html") <= sample_page_bytes)
    sample_df = bounded_sample(
        eligible_df, F.struct("page_id", "html"), sample_pages, pages.count()
    )
    return train_labeller(
        sorted({html for (html,) in sample_df.select("html").collect()})
    )


def train_labeller(
    html_docs: Sequence[str], steps: int = TRAINING_STEPS
) -> BlockLabeller:
    """Train a labeller on a sample of pages, which may be empty. Training is deterministic."""
    sample = [parse_page(html) for html in html_docs]
    words = [
        word for page in sample for block in page.blocks for word in block.text.split()
    ]
    words += [f"w{i}" for i in range(len(words), 5000)]
    synthetic, labels = zip(
        *(generate_synthetic_page(words, seed) for seed in range(SYNTHETIC_PAGES))
    )
    weak_labels = [_labels_from_markup(page) for page in sample]
    mask_flags = [False] * (len(synthetic) + len(sample)) + [True] * len(sample)
    features = extract_features([*synthetic, *sample, *sample], mask_flags)
    return BlockLabeller().fit(
        features, np.concatenate([*labels, *weak_labels, *weak_labels]), steps
    )


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Return ``(page_id, url, text)`` without boilerplate such as menus, notices, ads and comments.

    Character references are decoded, whitespace is collapsed, and blocks classified as main text
    are joined by single spaces. A block with a probability of exactly 0.5 is dropped. The text is
    empty for null or empty html and for pages without main text. Rows are processed independently,
    including duplicates and rows with nulls. Other columns are ignored, and empty input returns no
    rows.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, BATCH_BYTES):
            texts = extract_main_text_batch(batch["text"].to_pylist(), labeller)
            yield batch.set_column(2, "text", pa.array(texts, batch["text"].type))

    html_df = pages.select("page_id", "url", F.col("html").cast("string").alias("text"))
    return html_df.mapInArrow(extract, html_df.schema)


def extract_main_text_batch(
    html_docs: Sequence[str | None], labeller: BlockLabeller
) -> list[str]:
    """Return the main text of each page in a batch."""
    pages = [parse_page(html) for html in html_docs]
    features = extract_features(pages)
    predictions = np.split(
        labeller.logits(features) > 0, lengths_to_offsets(features.lengths)[1:-1]
    )
    return [
        " ".join(
            block.text
            for block, is_main in zip(page.blocks, page_predictions)
            if is_main
        )
        for page, page_predictions in zip(pages, predictions)
    ]


def _labels_from_markup(page: Page) -> np.ndarray:
    """Label each block from its markup: 1 for content, 0 for boilerplate, NaN if ambiguous."""
    has_content_landmark = any(
        block.element.landmark == CONTENT for block in page.blocks
    )

    def label_block(block: Block) -> float:
        if block.element.landmark == CONTENT:
            return 1 if 2 * block.link_chars < len(block.text) else np.nan
        is_outside_content = has_content_landmark and block.element.tag != "h1"
        return (
            0 if block.element.landmark == FURNITURE or is_outside_content else np.nan
        )

    return np.array([label_block(block) for block in page.blocks], float)
