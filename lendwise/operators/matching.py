"""Which terms of a term table occur as substrings of which texts.

A small term table is broadcast and tested against every text with ``instr``.
Its size is counted first; beyond ``broadcast_limit`` terms the texts are indexed
instead: every text position gives its ``1 .. key_len`` character keys, every term
gives one key (the term itself when shorter than ``key_len``, else its first
``key_len`` characters), the two sides meet in an equi-join on (key length, key),
and each hit is confirmed by comparing the term with the text at that position.
No pair is formed that does not share a key, so neither side needs to fit in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

BROADCAST_TERMS = 10_000
KEY_LEN = 3


def terms_in_texts(texts: DataFrame, ids: Sequence[str], text_col: str, terms: DataFrame, term_col: str,
                   broadcast_limit: int = BROADCAST_TERMS, key_len: int = KEY_LEN) -> DataFrame:
    """Distinct (``*ids``, ``term_col``) for every non-NULL term contained in a non-NULL text.

    An empty term is contained in every text, as with ``instr``.
    """
    ids = list(ids)
    texts = texts.filter(F.col(text_col).isNotNull())
    words = terms.select(term_col).filter(F.col(term_col).isNotNull()).distinct()
    if words.count() <= broadcast_limit:
        hits = texts.join(F.broadcast(words), F.instr(F.col(text_col), F.col(term_col)) > 0)
        return hits.select(*ids, term_col).distinct()
    keyed = (words.filter(F.length(term_col) > 0)
             .select(term_col, F.least(F.length(term_col), F.lit(key_len)).alias("_klen"))
             .withColumn("_key", F.substring(term_col, 1, key_len)))
    longest = keyed.agg(F.max(F.length(term_col))).scalar()
    windows = (texts.filter(F.length(text_col) > 0)
               .select(*ids, text_col, F.explode(F.sequence(F.lit(1), F.length(text_col))).alias("_i"))
               .select(*ids, F.substring(F.col(text_col), F.col("_i"), longest).alias("_window"))
               .select(*ids, "_window",
                       F.explode(F.sequence(F.lit(1), F.least(F.length("_window"), F.lit(key_len)))).alias("_klen"))
               .withColumn("_key", F.expr("substring(_window, 1, _klen)")))
    hits = (windows.join(keyed, ["_klen", "_key"])
            .filter(F.col("_window").startswith(F.col(term_col)))
            .select(*ids, term_col))
    if words.filter(F.length(term_col) == 0).count() > 0:
        hits = hits.unionByName(texts.select(*ids, F.lit("").alias(term_col)))
    return hits.distinct()
