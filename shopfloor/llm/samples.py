"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.session import materialize

WORD = re.compile(r"[^\W\d_]+")
# Rows are chosen in shares of this many.
SHARES = 1 << 40


def lower_words(text: str) -> list[str]:
    """The words of a text in lower case, one for each match of ``WORD`` in the text itself."""
    lower = text.lower()
    # A dotted capital I becomes two characters, the second of which is no letter.
    return WORD.findall(lower) if len(lower) == len(text) else [w.lower() for w in WORD.findall(text)]


def labelled_sample(docs: DataFrame, labels: DataFrame | None, label: str, per_class: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """About ``per_class`` texts of each label, or all if there are fewer, as ``(label, text)``.

    Labels come from ``labels`` (matched on the id) or, if that is None, from ``docs``
    itself. Rows are chosen by a hash of the id, so a rerun takes the same ones. The chosen
    ids number about ``per_class`` times the number of labels, which bounds the broadcast.
    """
    known = (docs if labels is None else labels).select(F.col(id_col).alias("id"), F.col(label).alias("label")).dropna()
    sizes = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    keep = F.lit(False)
    for value, size in sizes.items():
        share = min(SHARES, -(-per_class * SHARES // size))
        keep = keep | ((F.col("label") == F.lit(value)) & (F.pmod(F.xxhash64("id"), F.lit(SHARES)) < share))
    if labels is None:
        texts = docs.select(F.col(id_col).alias("id"), F.col(label).alias("label"), F.col(text_col).alias("text")).where(keep)
    else:
        texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(known.where(keep)), "id")
    return materialize(texts.where("text is not null").select("label", "text"), "labelled-sample")
