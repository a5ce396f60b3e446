"""Sentence-level toxicity scoring, trained on document labels by multiple-instance learning.

A document is toxic if any of its sentences is, so its probability is the noisy-OR of theirs
(Maron and Lozano-Pérez, 1998). Training through the noisy-OR fits a sentence model without
sentence labels, and that model then locates the offending sentences.

A sentence's log-odds increase with the weights of its terms (words and their stems). Probabilities
are represented as *hazards*, -log(1 - p), which turns the noisy-OR into a sum. A sentence with no
weighted terms has zero hazard, so length alone does not raise a clean document's score.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemetrics.llm import arrays, corpus
from lakemetrics.llm.words import split_words
from lakemetrics.sources.scratch import materialize

THRESHOLD = 0.3
MAX_TRAINING_DOCUMENTS = 30_000
STEM_LENGTHS = (5, 7)

_BIAS = -2.0
_PENALTY = 1.0
_STEPS, _STEP_SIZE = 300, 0.1
_MIN_SUPPORT = 2
_SENTENCE_TYPE = "struct<start: bigint, end: bigint, score: double, sentence: string>"
_ASSESSMENT_TYPE = f"struct<score: double, offending: array<{_SENTENCE_TYPE}>>"

_STOP, _SPACE = 1, 2
_BYTE_KINDS = bytes(
    _STOP * (b in b".!?") + _SPACE * (b in b" \t\r") for b in range(256)
)
_PUNCTUATION_TO_SPACES = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted term weights and the baseline hazard of a document (the noisy-OR ``leak``).

    A term is a lowercase word, or a stem followed by ``*``. Texts are never truncated, and a null
    or empty text is scored from ``leak`` alone. The methods return column expressions that score
    each row independently of its id and other columns.
    """

    weights: dict[str, float]
    leak: float

    def assess(
        self, text: Column | str = "text", threshold: float = THRESHOLD
    ) -> Column:
        """Return a struct of the toxicity probability (``score``) and the ``offending`` sentences.

        A sentence is offending if its own score is at least ``threshold``. Each entry holds its
        ``start`` and exclusive ``end`` in code points, its ``score`` and its text.
        """
        terms = list(self.weights)
        weights = np.array(list(self.weights.values()))

        def assess_texts(texts: pa.Array) -> pa.Array:
            sentences = _Sentences(texts)
            sentence_idx, term_idx = sentences.occurrences(terms)
            hazards = _hazard(
                np.bincount(sentence_idx, weights[term_idx], len(sentences.owner))
            )
            scores = -np.expm1(
                -self.leak - np.bincount(sentences.owner, hazards, len(texts))
            )
            offending = sentences.reaching(-np.expm1(-hazards), threshold)
            return pa.StructArray.from_arrays(
                [scores, offending], ["score", "offending"]
            )

        return arrays.map_texts(text, assess_texts, _ASSESSMENT_TYPE)

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic."""
        return self.assess(text)["score"]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS
) -> ToxicityModel:
    """Fit a model on a random sample of at most ``max_documents`` (doc_id, toxic) labels.

    Spark selects the terms associated with toxic documents and reduces each sentence to those
    terms. Only this reduced form is collected to the driver, where the lasso selects the final
    terms. Every label contributes to the fit, but duplicate texts and sentences are stored once to
    limit memory use.

    Null labels and labels with no matching document are ignored, and rows are deduplicated by id
    (see ``deduplicate_by_id``). If either class is missing, the model scores every text as 0.
    """
    texts = corpus.select_id_and_text(corpus.deduplicate_by_id(docs))
    sample = corpus.sample_training_labels(labels, "toxic", max_documents)
    examples = _deduplicate_examples(
        materialize(texts.join(F.broadcast(sample), "doc_id"), "zstd")
    )
    label_table = (
        examples.select("doc_id", "label", "copies").toArrow().sort_by("doc_id")
    )
    is_toxic = np.asarray(label_table["label"]) == 1
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel({}, 0.0)

    terms = _select_toxic_terms(examples, float(is_toxic.mean()))
    sentence_table = _distinct_sentences(examples, terms)
    term_idx, term_offsets = arrays.from_lists(sentence_table["terms"])
    doc_ids, doc_offsets = arrays.from_lists(sentence_table["doc_ids"])
    bags = _Bags(
        term=term_idx,
        term_sentence=arrays.parent_indices(term_offsets),
        doc=np.searchsorted(label_table["doc_id"], doc_ids),
        doc_sentence=arrays.parent_indices(doc_offsets),
        is_toxic=is_toxic,
        copies=np.asarray(label_table["copies"]),
    )
    weights, leak = _train(bags, len(terms))
    return ToxicityModel({t: w for t, w in zip(terms, weights.tolist()) if w > 0}, leak)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose toxicity score is below the threshold, unmodified."""
    return docs.filter(model.score(corpus.text_or_empty()) < threshold)


def toxicity_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and offending spans, holding out a quarter from training."""
    docs = corpus.read_table(spark, data_dir, "documents")
    is_held_out = corpus.in_fold(4, 2)
    model = fit_toxicity(
        docs, corpus.read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored = docs.select(
        "doc_id", model.assess(corpus.text_or_empty()).alias("verdict")
    )
    spans = F.transform(
        "verdict.offending", lambda s: F.concat_ws(":", s["start"], s["end"])
    )
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "verdict.score",
        (F.col("verdict.score") >= THRESHOLD).cast("int").alias("predicted"),
        F.array_join(spans, ",").alias("offending_spans"),
    )


class _Sentences:
    """Texts split into sentences at newlines and at terminal punctuation followed by whitespace."""

    def __init__(self, texts: pa.Array) -> None:
        data, text_offsets = arrays.utf8_bytes(texts)
        kinds = arrays.translate(data, _BYTE_KINDS)
        is_boundary = (data[:-1] == ord("\n")) | (kinds[:-1] == _STOP) & (
            kinds[1:] == _SPACE
        )
        offsets, self.bounds = arrays.split_texts(data, text_offsets, is_boundary)
        self.owner = arrays.parent_indices(self.bounds)
        self.strings = arrays.to_binary(data, offsets).view(pa.string())
        cleaned = arrays.to_binary(
            arrays.translate(data, _PUNCTUATION_TO_SPACES), offsets
        ).view(pa.string())
        words, word_offsets = split_words(cleaned)
        dict_array = words.dictionary_encode()
        self._distinct = pc.utf8_lower(dict_array.dictionary)
        self._codes = dict_array.indices.to_numpy()
        self._sentence = arrays.parent_indices(word_offsets)

    def occurrences(self, terms: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and term index of every occurrence of the given terms."""
        vocabulary = pa.array(terms, pa.string())
        matches = []
        for forms in self._forms():
            indices = np.asarray(pc.index_in(forms, vocabulary).fill_null(-1))[
                self._codes
            ]
            positions = np.flatnonzero(indices >= 0)
            matches.append([self._sentence[positions], indices[positions]])
        sentence_idx, term_idx = np.concatenate(matches, axis=1)
        return sentence_idx, term_idx

    def reaching(self, scores: np.ndarray, threshold: float) -> pa.ListArray:
        """Return each text's sentences that score at least ``threshold``, with their spans."""
        offsets = arrays.sizes_to_offsets(np.asarray(pc.utf8_length(self.strings)))
        selected = np.flatnonzero(scores >= threshold)
        text_starts = offsets[self.bounds[self.owner[selected]]]
        starts = offsets[selected] - text_starts
        ends = offsets[selected + 1] - text_starts
        columns = [starts, ends, scores[selected], self.strings.take(selected)]
        spans = pa.StructArray.from_arrays(
            columns, ["start", "end", "score", "sentence"]
        )
        return arrays.to_lists(spans, np.searchsorted(selected, self.bounds))

    def terms_by_text(self) -> pa.Table:
        """Return the distinct (text, term) pairs."""
        text_idx = self.owner[self._sentence]
        codes = self._codes
        pairs = [
            pa.table({"text": text_idx, "term": forms.take(codes)})
            for forms in self._forms()
        ]
        return (
            pa.concat_tables(pairs)
            .drop_null()
            .group_by(["text", "term"], False)
            .aggregate([])
        )

    def _forms(self) -> Iterator[pa.Array]:
        """Yield the distinct words, then their stems of each length (null for shorter words)."""
        yield self._distinct
        lengths = pc.utf8_length(self._distinct)
        for length in STEM_LENGTHS:
            stems = pc.utf8_slice_codeunits(self._distinct, 0, length)
            stem_terms = pc.binary_join_element_wise(stems, "*", "")
            yield pc.if_else(pc.greater_equal(lengths, length), stem_terms, None)


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Deduplicate by text and label, recording each group's row count in ``copies``."""
    groups = examples.groupBy(F.sha2("text", 256), "label")
    counts = groups.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    return corpus.join_by_id(examples, counts.select("doc_id", "copies"))


def _select_toxic_terms(examples: DataFrame, toxic_rate: float) -> list[str]:
    """Select terms with enough support in toxic documents and a toxic rate well above baseline.

    Duplicates count towards a term's support but not its toxic rate, so a heavily duplicated text
    neither makes its ordinary words look toxic nor raises the threshold for other terms.
    """

    def count_terms(batch: pa.RecordBatch) -> arrays.Batches:
        rows = _Sentences(batch["text"]).terms_by_text()
        label, copies = (batch[name].take(rows["text"]) for name in ("label", "copies"))
        rows = rows.append_column("label", label)
        rows = rows.append_column("support", pc.multiply(label, copies))
        aggregations = [("support", "sum"), ("label", "sum"), ("label", "count")]
        counts = rows.group_by("term", False).aggregate(aggregations)
        yield from counts.rename_columns(
            ["term", "support", "toxic", "seen"]
        ).to_batches()

    schema = "term string, support bigint, toxic bigint, seen bigint"
    partial_counts = arrays.map_batches(examples, count_terms, schema)
    has_support = F.sum("support") >= _MIN_SUPPORT
    is_predictive = F.sum("toxic") > F.sum("seen") * toxic_rate**0.5
    term_flags = partial_counts.groupBy("term").agg(
        (has_support & is_predictive).alias("telling")
    )
    return sorted(term_flags.filter("telling").toArrow()["term"].to_pylist())


def _distinct_sentences(examples: DataFrame, terms: list[str]) -> pa.Table:
    """Collect the distinct sentences, each represented as a sorted list of indices into ``terms``.

    The ``doc_ids`` column lists a document once for each time it contains the sentence.
    """

    def extract_terms(batch: pa.RecordBatch) -> arrays.Batches:
        sentences = _Sentences(batch["text"])
        sentence_idx, term_idx = sentences.occurrences(terms)
        matched_sentences, sizes = np.unique(sentence_idx, return_counts=True)
        lists = arrays.to_lists(
            term_idx[np.lexsort((term_idx, sentence_idx))],
            arrays.sizes_to_offsets(sizes),
        )
        doc_ids = batch["doc_id"].take(sentences.owner[matched_sentences])
        yield pa.record_batch([doc_ids, lists], ["doc_id", "terms"])

    sentence_terms = arrays.map_batches(
        examples, extract_terms, "doc_id bigint, terms array<bigint>"
    )
    sorted_doc_ids = F.sort_array(F.collect_list("doc_id")).alias("doc_ids")
    return (
        sentence_terms.groupBy("terms").agg(sorted_doc_ids).orderBy("terms").toArrow()
    )


def _hazard(weight_sums: np.ndarray) -> np.ndarray:
    """Compute the logistic model's sentence hazards, offset so that a zero weight sum gives 0."""
    return np.logaddexp(0, _BIAS + weight_sums) - np.logaddexp(0, _BIAS)


@dataclass(frozen=True)
class _Bags:
    """Multiple-instance training data: term-sentence pairs, document-sentence pairs and labels."""

    term: np.ndarray
    term_sentence: np.ndarray
    doc: np.ndarray
    doc_sentence: np.ndarray
    is_toxic: np.ndarray
    copies: np.ndarray

    def gradient(self, weights: np.ndarray, log_leak: float) -> np.ndarray:
        """Return the penalised negative log-likelihood gradient for the weights and log leak."""
        weight_sums = np.bincount(self.term_sentence, weights[self.term])
        hazard_sums = np.bincount(
            self.doc, _hazard(weight_sums)[self.doc_sentence], len(self.is_toxic)
        )
        hazards = np.exp(log_leak) + hazard_sums
        grad_doc = self.copies * np.where(
            self.is_toxic, np.exp(-hazards) / np.expm1(-hazards), 1
        )
        grad_sentence = np.bincount(self.doc_sentence, grad_doc[self.doc])
        grad_logit = grad_sentence / (1 + np.exp(-_BIAS - weight_sums))
        grad_weight = np.bincount(
            self.term, grad_logit[self.term_sentence], len(weights)
        )
        return np.append(grad_weight + _PENALTY, grad_doc.sum() * np.exp(log_leak))


def _train(bags: _Bags, n_terms: int) -> tuple[np.ndarray, float]:
    """Fit non-negative weights with an L1 (lasso) penalty using projected Adam."""
    params = np.append(np.full(n_terms, 0.5), np.log(bags.is_toxic.mean() / 2))
    moment1, moment2 = np.zeros((2, len(params)))
    for step in range(1, _STEPS + 1):
        grad = bags.gradient(params[:-1], params[-1])
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.95 * moment2 + 0.05 * grad**2
        scale = np.sqrt(moment2 / (1 - 0.95**step)) + 1e-9
        params -= _STEP_SIZE * moment1 / (1 - 0.9**step) / scale
        params[:-1] = params[:-1].clip(0)
    return params[:-1], float(np.exp(params[-1]))
