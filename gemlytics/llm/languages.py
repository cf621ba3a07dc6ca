"""Which languages a text is written in, as proportions.

Each language is a distribution over letter n-grams.  A text is taken as a
mixture of such distributions; expectation-maximisation finds the mixing
proportions, and a likelihood penalised for every further language decides
which languages the text really has.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemlytics.llm.heldout import held_out
from gemlytics.llm.wordhash import text_buffers
from gemlytics.sources.tables import read_table

UNKNOWN = "und"
PREDICTION = "lang_pred string, score double, languages array<string>, proportions array<double>"
GRAM_BYTES = 4
GRAM_BUCKETS = 1 << 16
CHUNK_BYTES = 1 << 18
EM_STEPS = 12
# Neighbouring n-grams overlap, so they carry less evidence than independent
# draws would; a further language must earn this many times log(n).
PENALTY = 3.0


def learn_languages(labelled: DataFrame, max_texts_per_language: int = 5000) -> tuple[list[str], np.ndarray]:
    """Languages and their n-gram log-probabilities, from ``labelled(doc_id, text, lang)``.

    Every language learns from about ``max_texts_per_language`` texts at most, chosen by
    a hash of doc_id.  Only counts reach the driver: one number for each language and n-gram.
    """
    labelled = labelled.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return [], np.zeros((0, GRAM_BUCKETS), dtype=np.float32)
    shares = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, max_texts_per_language / sizes[lang]))])
    place = F.create_map(*[F.lit(x) for i, lang in enumerate(languages) for x in (lang, i)])
    chosen = labelled.where(F.xxhash64("doc_id", F.lit("language sample")) / F.lit(2.0**64) + 0.5 <= shares[F.col("lang")])
    counts = (
        chosen.select(place[F.col("lang")].alias("lang"), _letters().alias("letters"))
        .mapInArrow(partial(_count_grams, languages=len(languages)), "lang int, gram int, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    )
    table = np.full((len(languages), GRAM_BUCKETS), 0.5)
    table[counts["lang"].to_numpy(), counts["gram"].to_numpy()] += counts["n"].to_numpy()
    return languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def predict_languages(docs: DataFrame, languages: list[str], log_probs: np.ndarray) -> DataFrame:
    """``doc_id, lang_pred, score, languages, proportions`` for every row of ``docs(doc_id, text)``.

    ``languages`` are the selected ones, by falling share; ``lang_pred`` is the first and
    ``score`` its share.  A text that is null or has no letter is ``und`` with score 0, as is
    every text when no language was learned.  Equal shares fall to the name that sorts first.
    Rows alike in id and text are all kept, with the same prediction.
    """
    found = _prediction(languages, log_probs).alias("found")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), found).select("doc_id", "found.*")


def in_known_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is in some language, with all of their columns.

    Languages are learned from the rows that name one in ``lang``; where ``lang`` is null, the
    predicted one is filled in.  Texts whose predicted language is ``und`` are left out; where no
    language could be learned, those without a letter.
    """
    languages, log_probs = learn_languages(docs)
    predicted = docs.select(F.struct("*").alias("row"), _prediction(languages, log_probs).alias("found"))
    known = F.col("found.lang_pred") != UNKNOWN if len(languages) else F.col("row.text").rlike(r"\p{L}")
    lang = F.coalesce("row.lang", F.nullif("found.lang_pred", F.lit(UNKNOWN))).alias("lang")
    return predicted.where(known).select(*[lang if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns])


def _prediction(languages: list[str], log_probs: np.ndarray) -> F.Column:
    """What is predicted for ``text``.  Only its letters go to Python; the rest of a row stays where it is."""
    def predict(letters: pa.Array) -> pa.Array:
        return _predict(letters, languages, log_probs)

    # Called deterministic, it would run once more for every filter on its result.
    predict = F.arrow_udf(predict, PREDICTION).asNondeterministic()
    return predict(F.when(F.col("text").rlike(r"\p{L}"), _letters()))


def _letters() -> F.Column:
    """Lower-case letters with one space between words, padded so that short words have n-grams too."""
    words = F.trim(F.regexp_replace(F.lower(F.col("text").cast("string")), r"[^\p{L}\p{M}]+", " "))
    return F.concat(F.lit("   "), words, F.lit(" "))


def _grams(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For a chunk of rows: first row, row count, each n-gram's row and bucket."""
    offsets, data = text_buffers(texts)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1
        stop = min(max(stop, row + 1), len(texts), row + GRAM_BUCKETS)
        part = data[offsets[row] : offsets[stop]].astype(np.uint32)
        counts = np.maximum(np.diff(offsets[row : stop + 1]) - GRAM_BYTES + 1, 0)
        rows = np.repeat(np.arange(stop - row, dtype=np.uint32), counts)
        skipped = offsets[row:stop] - offsets[row] - np.concatenate(([0], np.cumsum(counts)[:-1]))
        starts = np.arange(len(rows)) + np.repeat(skipped, counts)
        if len(part) >= GRAM_BYTES:
            code = part[:-3] | part[1:-2] << np.uint32(8) | part[2:-1] << np.uint32(16) | part[3:] << np.uint32(24)
            code = (code ^ code >> np.uint32(15)) * np.uint32(0x9E3779B1) >> np.uint32(16)
        else:
            code = part[:0]
        yield row, stop - row, rows, code[starts]
        row = stop


def _count_grams(batches: Iterator[pa.RecordBatch], languages: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((languages, GRAM_BUCKETS), dtype=np.int64)
    for batch in batches:
        langs = batch.column(0).to_numpy()
        for first, _, rows, grams in _grams(batch.column(1)):
            cells = langs[first + rows].astype(np.int64) * GRAM_BUCKETS + grams
            counts += np.bincount(cells, minlength=counts.size).reshape(counts.shape)
    lang, gram = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(lang.astype(np.int32)), pa.array(gram.astype(np.int32)), pa.array(counts[lang, gram])],
        names=["lang", "gram", "n"])


def _predict(letters: pa.Array, languages: list[str], log_probs: np.ndarray) -> pa.Array:
    names = np.array(languages, dtype=object)
    sets, parts = [], []
    for _, n, rows, grams in _grams(letters):
        shares = np.zeros((n, len(languages)))
        if len(grams) and len(languages):
            keys, counts = np.unique(rows << np.uint32(16) | grams, return_counts=True)
            seen, starts = np.unique(keys >> np.uint32(16), return_index=True)
            shares[seen] = mixture_shares(log_probs[:, keys & np.uint32(0xFFFF)], counts.astype(np.float64), starts)
        order = np.argsort(-shares, axis=1, kind="stable")
        sizes = (shares > 0).sum(axis=1)
        sets += [names[order[i, : sizes[i]]].tolist() for i in range(n)]
        parts += [shares[i, order[i, : sizes[i]]].tolist() for i in range(n)]
    return pa.StructArray.from_arrays(
        [
            pa.array([s[0] if s else UNKNOWN for s in sets], type=pa.string()),
            pa.array([min(1.0, p[0]) if p else 0.0 for p in parts], type=pa.float64()),
            pa.array(sets, type=pa.list_(pa.string())),
            pa.array(parts, type=pa.list_(pa.float64())),
        ],
        names=["lang_pred", "score", "languages", "proportions"])


def mixture_shares(log_probs: np.ndarray, counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Share of each language in each text; languages left out of a text's set have 0.

    ``log_probs`` has a row per language and a column per distinct n-gram of a text,
    ``counts`` its occurrences; a text's columns begin at its entry of ``starts``.
    The set of k languages is the k with the largest shares in the mixture of all.
    """
    n_langs, texts = len(log_probs), len(starts)
    totals = np.add.reduceat(counts, starts)
    alone = np.add.reduceat(log_probs * counts, starts, axis=1).T
    best = alone.max(axis=1) - PENALTY * np.log(totals + 1)
    shares = np.zeros((texts, n_langs))
    shares[np.arange(texts), alone.argmax(axis=1)] = 1.0
    if n_langs == 1:
        return shares
    full, fit = _em(log_probs, counts, starts, np.ones((texts, n_langs)))
    # No smaller set can fit better than all languages together.
    open_ = np.flatnonzero(fit - 2 * PENALTY * np.log(totals + 1) > best)
    rank = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1)
    ends = np.append(starts[1:], len(counts))
    for size in range(2, n_langs + 1):
        if not len(open_):
            break
        columns = np.concatenate([np.arange(starts[i], ends[i]) for i in open_])
        lengths = ends[open_] - starts[open_]
        found, fit = _em(log_probs[:, columns], counts[columns], np.concatenate(([0], np.cumsum(lengths)[:-1])),
                         (rank[open_] < size).astype(float))
        fit -= size * PENALTY * np.log(totals[open_] + 1)
        better = fit > best[open_]
        open_, found, fit = open_[better], found[better], fit[better]
        shares[open_], best[open_] = found, fit
    return shares


def _em(log_probs: np.ndarray, counts: np.ndarray, starts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mixing shares among the allowed languages and the log-likelihood they reach."""
    top = log_probs.max(axis=0)
    probs = np.exp(log_probs - top)
    lengths = np.diff(np.append(starts, len(counts)))
    totals = np.add.reduceat(counts, starts)
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(EM_STEPS):
        weighted = probs * np.repeat(shares.T, lengths, axis=1)
        weighted *= counts / np.maximum(weighted.sum(axis=0), 1e-300)
        shares = (np.add.reduceat(weighted, starts, axis=1) / totals).T
    mixed = np.maximum((probs * np.repeat(shares.T, lengths, axis=1)).sum(axis=0), 1e-300)
    return shares, np.add.reduceat(counts * (np.log(mixed) + top), starts)


def document_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    languages, log_probs = learn_languages(docs.where(~held_out()))
    predicted = predict_languages(docs, languages, log_probs)
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages", "proportions")
