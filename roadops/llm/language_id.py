"""Tell the language of whole texts by how well they compress.

Every language has a dictionary of raw sample text.  Texts are lower-cased and keep only their
words.  A text is cut into blocks, and each block is compressed with each dictionary; the language whose dictionary gives the fewest bytes in all
wins.  The score is the share of bytes saved against the runner-up.  Texts whose margin is
narrow are rejected.

Learning takes a bounded sample: of every language, up to ``SLOTS`` documents chosen by a hash
of their id, and at most ``SAMPLE_CHARS`` characters of each.  Prediction covers whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadops.llm.texts import keeps_names

SLOTS = 64
SAMPLE_CHARS = 2048
BLOCK_CHARS = 4096   # a longer block would lean on itself rather than on the dictionary
LEVEL = 6            # lower levels miss the short matches that tell languages apart
MIN_MARGIN = 0.002
UNKNOWN = "und"
NO_WORDS = re.compile(r"[\s\d!-/:-@\[-`{-~]+")  # white space, digits and ASCII punctuation


def words_only(text: str) -> str:
    return NO_WORDS.sub(" ", text.lower())


def language_samples(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                     slots: int = SLOTS, sample_chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """Raw dictionary content for each language among the labelled rows of ``docs``.

    Rows without a language, an id or any letter teach nothing.  The ids are chosen first, from
    narrow columns and with one row for each language and slot; only their texts are read.
    """
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        F.col("lang").isNotNull() & F.col("id").isNotNull() & F.col("text").rlike(r"\p{L}"))
    order = F.xxhash64(F.lit("sample"), "id")
    slot = F.pmod(F.xxhash64("id"), F.lit(slots))
    chosen = (labelled.groupBy(F.col("lang").alias("_lang"), slot.alias("_slot"))
              .agg(F.min(order).alias("_order")))
    texts = (labelled.join(chosen, (F.col("lang") == F.col("_lang")) & (slot == F.col("_slot")) & (order == F.col("_order")))
             .select("lang", F.col("_slot").alias("slot"), F.substring("text", 1, sample_chars).alias("text")).distinct())
    samples: dict[str, list[str]] = {}
    for row in sorted(texts.toLocalIterator(), key=lambda r: (r["lang"], r["slot"], r["text"])):
        samples.setdefault(row["lang"], []).append(words_only(row["text"]))
    return {lang: "\n".join(parts).encode() for lang, parts in sorted(samples.items())}


def compressed_sizes(text: str, compressors: list) -> list[int]:
    """Bytes that each language's dictionary needs for the whole text."""
    text = words_only(text)
    blocks = [text[i:i + BLOCK_CHARS].encode() for i in range(0, len(text), BLOCK_CHARS)]
    return [sum(len(c.compress(b)) for b in blocks) for c in compressors]


@keeps_names
def identify_language(docs: DataFrame, samples: dict[str, bytes], min_margin: float = MIN_MARGIN,
                      text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``accepted``.

    A NULL text, one without any letter, or a lack of samples gives ``und`` with score 0, not
    accepted.  Equal sizes go to the first language by code point, with score 0.  With a single
    sampled language there is no runner-up, and its score is 1.  Input columns with an output's
    name are replaced.
    """
    languages = list(samples)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        import zstandard
        compressors = []
        for content in samples.values():
            raw = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(level=LEVEL)
            compressors.append(zstandard.ZstdCompressor(
                dict_data=raw, level=LEVEL, write_checksum=False, write_content_size=False, write_dict_id=False))
        for texts in batches:
            rows = []
            for text in texts:
                if text is None or not languages:
                    rows.append((UNKNOWN, 0.0))
                    continue
                sizes = sorted(zip(compressed_sizes(text, compressors), languages))
                margin = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
                rows.append((sizes[0][1], margin))
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    # Texts without a letter never reach the compressors.
    readable = F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col))
    out = docs.select("*", predict(readable).alias("_seen"))
    return out.select(*docs.columns, "_seen.lang_pred", "_seen.score", _accepted(F.col("_seen"), min_margin).alias("accepted"))


def _accepted(seen: Column, min_margin: float) -> Column:
    return (seen["lang_pred"] != UNKNOWN) & (seen["score"] >= min_margin)
