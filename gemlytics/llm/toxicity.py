"""Toxic documents, by a learned lexicon that also catches misspelt terms.

The lexicon comes from labelled documents: the words that mark the toxic ones.
It is kept as a trie and intersected with a Levenshtein
automaton, so one walk over a word's letters tells whether it is a term or one
edit away from one.  What stands around a hit then tells abuse from quotation.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gemlytics.llm.heldout import held_out
from gemlytics.sources.tables import read_table

# Letters and digits, with masking characters only between them: st*pid, id!ot.
TOKEN = re.compile(r"[^\W_]+(?:[*@$!'_-][^\W_]+)*")
MIN_TERM = 3
MIN_FUZZY = 5  # letters of a term whose misspellings are looked for
FALSE_TERMS = 0.1  # terms expected to enter the lexicon by chance
CONTEXT = 80  # characters looked at on either side of a hit

QUOTES = "\"“”„«»‘’"
REPORTING = {"said", "says", "wrote", "called", "quote", "quoted", "sagte", "schrieb", "nannte", "dit", "écrit", "appelé", "dijo", "escribió", "llamó"}
ADDRESS = {"you", "your", "you're", "du", "dich", "dein", "ihr", "tu", "te", "toi", "vous", "tú", "eres", "usted"}

# Weights of a hit before any training: term or misspelling, in abuse or in quotation.
PRIOR_WEIGHTS = np.array([-3.0, 5.0, 1.0, 4.0, 0.5])


class Lexicon:
    """Terms intersected with a Levenshtein automaton of one edit.

    ``terms`` maps a term to whether misspellings of it count, too.  The combined automaton is
    built while words are read: a state is the set of places in the trie, each with the
    edits spent, and every transition is worked out once.  ``usual`` words are close to a
    term but mean something else.
    """

    def __init__(self, terms: dict[str, bool], usual: frozenset[str] = frozenset()):
        self.terms, self.usual = terms, usual
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, str] = {}
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.ends[node] = term
        self.states: dict[frozenset, int] = {}
        self.places: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.found: list[tuple[int, str]] = []  # for a word that ends here: edits and term
        self.start = self._state({(0, 0)})

    def _state(self, places: set[tuple[int, int]]) -> int:
        # A letter missing from the word costs an edit and reads nothing.
        places = places | {(child, 1) for node, edits in places if edits == 0 for child in self.children[node].values()}
        places = frozenset((n, e) for n, e in places if e == 0 or (n, 0) not in places)
        if places not in self.states:
            self.states[places] = len(self.places)
            self.places.append(places)
            self.moves.append({})
            self.found.append(min(((e, self.ends[n]) for n, e in places
                                   if n in self.ends and (e == 0 or self.terms[self.ends[n]])), default=(2, "")))
        return self.states[places]

    def _move(self, state: int, letter: str) -> int:
        places = set()
        for node, edits in self.places[state]:
            if letter in self.children[node]:
                places.add((self.children[node][letter], edits))
            if edits == 0:
                places.add((node, 1))
                places.update((child, 1) for child in self.children[node].values())
        to = self._state(places) if places else -1
        self.moves[state][letter] = to
        return to

    def match(self, word: str) -> tuple[int, str]:
        """Edits and term: 0 for a term itself, 1 for a misspelt one, 2 for any other word."""
        state = self.start
        for letter in word:
            following = self.moves[state].get(letter)
            state = self._move(state, letter) if following is None else following
            if state < 0:
                return 2, ""
        edits, term = self.found[state]
        return (2, "") if edits == 1 and word in self.usual else (edits, term)


def is_quotation(text: str, start: int, end: int) -> bool:
    """Whether the word at ``start:end`` is reported rather than said to someone."""
    before, after = text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]
    quoted = sum(before.count(q) for q in QUOTES) % 2 == 1 and any(q in after for q in QUOTES)
    around = set(TOKEN.findall(before)) | set(TOKEN.findall(after))
    return quoted + 0.5 * bool(around & REPORTING) - 0.5 * bool(around & ADDRESS) >= 0.5


def hit_counts(text: str | None, lexicon: Lexicon) -> tuple[int, int, int, int]:
    """Terms in abuse and in quotation, then misspelt terms in abuse and in quotation; 3 of each at most count."""
    text = (text or "").lower()
    hits = {w: e for w in set(TOKEN.findall(text)) if (e := lexicon.match(w)[0]) < 2}
    counts = [0, 0, 0, 0]
    if hits:
        for match in TOKEN.finditer(text):
            if match[0] in hits:
                counts[2 * hits[match[0]] + is_quotation(text, match.start(), match.end())] += 1
    return tuple(min(3, c) for c in counts)


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_texts_per_class: int = 6000) -> tuple[Lexicon, np.ndarray]:
    """Lexicon and weights from ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``.

    Of each class, about ``max_texts_per_class`` labelled documents at most are read, chosen by
    a hash of doc_id; null labels are skipped.  Without toxic documents the lexicon is empty.
    """
    labels = labels.where("toxic in (0, 1)").select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
    sizes = {r["toxic"]: r["n"] for r in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    place = F.xxhash64("doc_id", F.lit("toxicity sample")) / F.lit(2.0**64) + 0.5
    share = F.when(F.col("toxic") == 1, max_texts_per_class / max(1, sizes.get(1, 0))).otherwise(max_texts_per_class / max(1, sizes.get(0, 0)))
    sample = F.broadcast(labels.where(place <= share))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(sample, "doc_id").select("text", "toxic")
    found = texts.mapInArrow(_word_counts, "word string, toxic long, clean long").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic >= 3 or word = ''")
    # The row without a word counts the documents themselves.
    totals = found.where("word = ''").first()
    if totals is None or not totals["toxic"] or not totals["clean"]:
        return Lexicon({}), PRIOR_WEIGHTS
    base = totals["toxic"] / (totals["toxic"] + totals["clean"])
    marking = found.where(f"word != '' and toxic > 9 * clean * {base / (1 - base)}").toArrow().to_pylist()
    terms = choose_terms(marking, base, found.count())
    close = texts.mapInArrow(partial(_lookalikes, terms=terms), "word string, toxic long, clean long").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    # A neighbour of a term that clean documents have, and that does not mark toxic ones as terms do, is a word of its own.
    usual = frozenset(r["word"] for r in close.where(f"clean > 0 and toxic <= 9 * clean * {base / (1 - base)}").collect())
    rows = texts.mapInArrow(partial(_training_rows, terms=terms, usual=usual), "hits array<long>, toxic long, n long").groupBy(
        "hits", "toxic").agg(F.sum("n").alias("n")).collect()
    classes = {t: sum(r["n"] for r in rows if r["toxic"] == t) for t in (0, 1)}
    weights = fit_weights(
        np.array([[1, *_present(r["hits"])] for r in rows], dtype=float), np.array([r["toxic"] for r in rows], dtype=float),
        np.array([r["n"] * sizes[r["toxic"]] / classes[r["toxic"]] for r in rows]))
    return Lexicon(terms, usual), weights


def choose_terms(marking: list[dict], base: float, tried: int) -> dict[str, bool]:
    """Words that mark toxic documents more than chance explains, given how many words were ``tried``."""
    limit = math.log(max(1, tried) / FALSE_TERMS)

    def evidence(toxic: int, clean: int) -> float:
        share = toxic / (toxic + clean)
        return toxic * math.log(share / base) + (clean * math.log((1 - share) / (1 - base)) if clean else 0)

    return {r["word"]: len(r["word"]) >= MIN_FUZZY for r in marking if evidence(r["toxic"], r["clean"]) > limit}


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch and word: the documents of each class that have it."""
    for batch in batches:
        classes = (Counter(), Counter())
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            classes[toxic].update({"", *(w for w in TOKEN.findall((text or "").lower()) if len(w) >= MIN_TERM)})
        words = list(classes[0] | classes[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(words, type=pa.string()), *[pa.array([classes[c][w] for w in words], type=pa.int64()) for c in (1, 0)]],
            names=["word", "toxic", "clean"])


def _lookalikes(batches: Iterator[pa.RecordBatch], terms: dict[str, bool]) -> Iterator[pa.RecordBatch]:
    """Per batch and word one edit away from a term: the documents of each class that have it."""
    lexicon = Lexicon(terms)
    for batch in _word_counts(batches):
        yield batch.filter(pa.array([lexicon.match(word)[0] == 1 for word in batch.column(0).to_pylist()], type=pa.bool_()))


def _training_rows(batches: Iterator[pa.RecordBatch], terms: dict[str, bool], usual: frozenset[str]) -> Iterator[pa.RecordBatch]:
    lexicon = Lexicon(terms, usual)
    for batch in batches:
        counts = Counter((hit_counts(t, lexicon), y) for t, y in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        yield pa.RecordBatch.from_arrays(
            [pa.array([list(k[0]) for k in counts], type=pa.list_(pa.int64())), pa.array([k[1] for k in counts], type=pa.int64()),
             pa.array(list(counts.values()), type=pa.int64())], names=["hits", "toxic", "n"])


def _present(hits: tuple[int, ...]) -> list[int]:
    """One clear hit says as much as several."""
    return [min(1, h) for h in hits]


def fit_weights(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Logistic regression, held near the prior weights where the documents say little."""
    weights = PRIOR_WEIGHTS.copy()
    pull = np.array([0.01, 1.0, 1.0, 1.0, 1.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (n * (p - y)) + pull * (weights - PRIOR_WEIGHTS)
        bend = (x * (n * p * (1 - p))[:, None]).T @ x + np.diag(pull)
        weights = weights - np.clip(np.linalg.solve(bend, slope), -2, 2)
    return weights


def score_toxicity(docs: DataFrame, lexicon: Lexicon, weights: np.ndarray) -> DataFrame:
    """``doc_id, score, hits`` for every row of ``docs(doc_id, text)``.

    ``score`` is the probability of the toxic label; ``hits`` are terms in abuse and in quotation,
    then misspelt ones.  A null or empty text scores like any text without hits.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        partial(_scores, lexicon=lexicon, weights=weights), "doc_id long, score double, hits array<long>")


def _scores(batches: Iterator[pa.RecordBatch], lexicon: Lexicon, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hits = [hit_counts(text.as_py(), lexicon) for text in batch.column(1)]
        logits = weights[0] + np.array([_present(h) for h in hits], dtype=float).reshape(-1, 4) @ weights[1:]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(1 / (1 + np.exp(-logits))), pa.array([list(h) for h in hits], type=pa.list_(pa.int64()))],
            names=["doc_id", "score", "hits"])


def toxic_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = learn_toxicity(docs, labels.where(~held_out()))
    scored = score_toxicity(docs, *model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "hits")
