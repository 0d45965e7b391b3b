"""Token counts of the sections of a document, from one encoding of the whole text.

Encoding every section on its own would count other tokens than training
sees, because tokens form across section borders.  Here the whole text is
encoded once, the byte span of every token is laid over the spans of the
sections, and a token that crosses a border is given to one section by a rule
that the caller names.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm.bpe import SPLIT_PATTERN
from cadastra.llm.documents import read_documents, read_ranks, tokenizer_file

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Which section gets a token that crosses a border: the one it starts in, the one it ends in,
#: or the one that holds most of its bytes (the earlier one if two hold as much).
RULES = ("start", "end", "most")


def section_starts(data: bytes, border: bytes = b"\n") -> np.ndarray:
    """First byte of every section; a section runs to the next border, which belongs to it.  At least one section."""
    marks = np.flatnonzero(np.frombuffer(data, np.uint8) == border[0]) + 1
    return np.concatenate([[0], marks[marks < len(data)]]).astype(np.int64)


def attribute_tokens(starts: np.ndarray, sizes: np.ndarray, rule: str) -> np.ndarray:
    """Tokens in each section, from the sections' first bytes and the tokens' byte lengths, in order."""
    ends = np.cumsum(sizes)
    begins = ends - sizes
    first = np.searchsorted(starts, begins, "right") - 1
    last = np.searchsorted(starts, ends - 1, "right") - 1
    if rule == "start":
        chosen = first
    elif rule == "end":
        chosen = last
    elif rule == "most":
        chosen = first.copy()
        for token in np.flatnonzero(first != last):
            edges = np.clip(np.append(starts[first[token]:last[token] + 1], ends[token]), begins[token], ends[token])
            chosen[token] += int(np.argmax(np.diff(edges)))
    else:
        raise ValueError(f"rule must be one of {RULES}, not {rule}")
    return np.bincount(chosen, minlength=len(starts))


def count_section_tokens(docs: DataFrame, ranks_path: str, rule: str = "start") -> DataFrame:
    """Per document: doc_id, n_tokens, n_sections, and for each line its first character and its tokens.

    The section counts add up to ``n_tokens``.  A null or empty text has no
    tokens and one empty section.  Every row gives one row; only doc_id and
    text are read, other columns may have any name.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}, not {rule}")
    shared = SparkSession.getActiveSession().sparkContext.broadcast(read_ranks(ranks_path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = shared.value
        encoding = tiktoken.Encoding("sections", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        size_of = np.zeros(max(ranks.values()) + 1, np.int64)
        size_of[list(ranks.values())] = [len(token) for token in ranks]
        for batch in batches:
            totals, firsts, tokens = [], [], []
            for text in batch["text"]:
                text = text.as_py() or ""
                data = text.encode("utf-8")
                ids = np.array(encoding.encode_ordinary(text), np.int64)
                starts = section_starts(data)
                totals.append(len(ids))
                tokens.append(attribute_tokens(starts, size_of[ids], rule))
                characters = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
                firsts.append(characters[starts] - 1 if data else np.zeros(1, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(totals, pa.int64()), pa.array([len(f) for f in firsts], pa.int64()),
                 pa.array(firsts, pa.list_(pa.int64())), pa.array(tokens, pa.list_(pa.int64()))],
                ["doc_id", "n_tokens", "n_sections", "section_starts", "section_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        count, "doc_id BIGINT, n_tokens BIGINT, n_sections BIGINT, section_starts ARRAY<BIGINT>, section_tokens ARRAY<BIGINT>")


def section_token_report(spark: SparkSession, area: str) -> DataFrame:
    """Token counts of every document and of each of its lines; a crossing token belongs to the line it starts in."""
    return count_section_tokens(read_documents(spark, area), tokenizer_file("byte_bpe_50k.tiktoken"))
