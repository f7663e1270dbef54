"""Detect licence notices with a paragraph classifier and verify them against templates. Uses no Python UDFs.

A multinomial logistic regression over a paragraph's unigrams and bigrams predicts a licence family, ``unknown``
(a licence outside those families) or ``none``. The temperature and the ``unknown`` intercept offset are calibrated on
held-out examples, including licences not seen in training. A family is reported only if the paragraph also contains
most of the bigrams of one of its templates.
"""

import json
import zlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_repeat,
    array_sort,
    array_union,
    avg,
    coalesce,
    col,
    concat_ws,
    crc32,
    element_at,
    exists,
    exp,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    lit,
    log,
    lower,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from flagfall.llm.licence_notices import (
    NOTICE_TEMPLATES,
    NEGATIVE_EXAMPLES,
    UNKNOWN_LICENCE_NOTICES,
    STOP_WORDS,
)
from flagfall.llm.tables import draw, store, text_or_empty, unique_column_name
from flagfall.operators.frames import union_by_name

# The first two classes, and their labels.
NONE, UNKNOWN = "none", "unknown"
NONE_LABEL, UNKNOWN_LABEL = 0, 1

LINE_BREAK_PATTERN = r"[\r\n]+"
WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"
LEGAL_KEYWORD_PATTERN = r"(?i)licen[cs]|copyright|rights reserved|public domain|permission|redistribut|proprietary|\bCC0\b"

VARIANTS_PER_NOTICE = 16
HARD_NEGATIVES_PER_NOTICE = 4
HOLDOUT_ONE_IN = 4
WORD_DROPOUT_ONE_IN = 10
REGULARIZATION = 1e-4
TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0, 3.0)
UNKNOWN_OFFSETS = (-1.0, -0.5, 0.0, 0.5, 1.0, 1.5, 2.0, 3.0)
LOOKUP_BUCKETS = 128


@dataclass(frozen=True)
class LicenceModel:
    """Classifier parameters: per-class weights for each n-gram, and each family's templates as lists of bigrams."""

    classes: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    templates: dict[str, list[list[str]]]
    temperature: float = 1.0


def fit_licence_model(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICE_TEMPLATES,
    *,
    max_prose_paragraphs: int = 2000,
    text_column: str = "text",
) -> LicenceModel:
    """Train and calibrate the classifier on original and augmented notices, prose negatives and hard negatives.

    Prose negatives are one paragraph from each of at most ``max_prose_paragraphs`` hash-sampled documents, excluding
    paragraphs with legal keywords. The vocabulary comes from the notices, so model size is independent of the corpus.
    """
    texts_by_class = {
        NONE: NEGATIVE_EXAMPLES,
        UNKNOWN: UNKNOWN_LICENCE_NOTICES,
        **notices,
    }
    classes = list(texts_by_class)
    rows = [
        {"label": label, "number": index, "text": text}
        for label, texts in enumerate(texts_by_class.values())
        for index, text in enumerate(texts)
    ]
    seed_df = docs.sparkSession.tvf.inline(
        _json_literal(rows, "array<struct<label: int, number: int, text: string>>")
    )
    seed_df = seed_df.withColumn("words", _tokenize(col("text")))
    notice_rows = (
        seed_df.filter(col("label") != NONE_LABEL)
        .select("label", "words", _bigrams(col("words")))
        .collect()
    )
    vocabulary = sorted(
        {ngram for _, words, bigrams in notice_rows for ngram in words + bigrams}
    )
    templates = {
        family: [
            bigrams for label, _, bigrams in notice_rows if classes[label] == family
        ]
        for family in notices
    }

    examples_df = union_by_name(
        [
            _augment_notices(seed_df),
            _generate_hard_negatives(seed_df),
            _sample_prose_negatives(docs, text_column, max_prose_paragraphs),
        ]
    )
    ngrams_df = examples_df.select(
        "label", "held_out", _ngrams(col("words")).alias("grams")
    )
    examples_df = store(
        ngrams_df.repartition(1).sortWithinPartitions("label", "held_out", "grams")
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=REGULARIZATION, standardization=False, maxIter=60
    )
    lr_model = estimator.fit(vectorizer.transform(examples_df.filter("NOT held_out")))
    weights = dict(
        zip(vocabulary, lr_model.coefficientMatrix.toArray().T.round(3).tolist())
    )
    model = LicenceModel(
        classes,
        lr_model.interceptVector.toArray().round(3).tolist(),
        weights,
        templates,
    )
    return _calibrate(model, examples_df.filter("held_out"))


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    *,
    min_probability: float = 0.5,
    min_similarity: float = 0.6,
    paragraph_break: str = LINE_BREAK_PATTERN,
    text_column: str = "text",
) -> DataFrame:
    """Add ``licences``, the sorted families found in a document, and ``findings``, one per paragraph with a notice.

    A finding contains the zero-based ``paragraph`` index, the ``predicted`` class and its ``probability``, the
    ``similarity`` to that family's closest template, and the ``family``: the prediction if both scores meet their
    thresholds, otherwise ``unknown``. Paragraphs are split on ``paragraph_break`` (line breaks by default), and a
    paragraph with several notices is assigned the most probable class.

    Every paragraph is classified regardless of text length, without a shuffle; null and empty texts have no findings.
    Ties resolve to the first class. Duplicate rows and other columns are preserved, existing ``licences`` and
    ``findings`` columns are overwritten, and empty input produces empty output.
    """
    known_words = [ngram for ngram in model.weights if " " not in ngram]
    templates = _json_literal(model.templates, "map<string, array<array<string>>>")

    def build_finding(words: Column, paragraph_index: Column, scores: Column) -> Column:
        predicted = element_at(
            lit(model.classes), array_position(scores, array_max(scores)).cast("int")
        )
        similarity = _bind_once(
            _bigrams(words),
            lambda bigrams: _max_template_containment(
                bigrams, try_element_at(templates, predicted)
            ),
        )
        probability = array_max(scores) / aggregate(
            scores, lit(0.0), lambda total, value: total + value
        )
        return struct(
            paragraph_index.alias("paragraph"),
            predicted.alias("predicted"),
            probability.alias("probability"),
            coalesce(similarity, lit(0.0)).alias("similarity"),
        )

    def classify(words: Column, paragraph_index: Column) -> Column:
        # Skip scoring paragraphs with no in-vocabulary words, since their feature vector is empty.
        has_features = exists(words, lambda word: word.isin(known_words))
        return when(
            has_features,
            _bind_once(
                _relative_probabilities(model, _ngrams(words)),
                lambda scores: build_finding(words, paragraph_index, scores),
            ),
        )

    def assign_family(finding: Column) -> Column:
        is_confirmed = (finding["probability"] >= min_probability) & (
            finding["similarity"] >= min_similarity
        )
        return finding.withField(
            "family", when(is_confirmed, finding["predicted"]).otherwise(UNKNOWN)
        )

    paragraphs = split(text_or_empty(text_column), paragraph_break)
    predictions = transform(
        paragraphs,
        lambda text, i: _bind_once(_tokenize(text), lambda words: classify(words, i)),
    )
    findings_column = unique_column_name(docs, "found")
    scanned_df = docs.withColumn(
        findings_column,
        transform(
            F.filter(predictions, lambda finding: finding["predicted"] != NONE),
            assign_family,
        ),
    )
    families = array_sort(array_distinct(col(findings_column)["family"]))
    return scanned_df.withColumns(
        {"licences": families, "findings": col(findings_column)}
    ).drop(findings_column)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), func)[0]


def _json_literal(value, data_type: str) -> Column:
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def _tokenize(text: Column) -> Column:
    return F.filter(
        split(lower(text), WORD_SEPARATOR_PATTERN),
        lambda word: ~word.isin("", *STOP_WORDS),
    )


def _bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, greatest(size(words), lit(1)))
    return array_distinct(
        transform(next_words, lambda word, i: concat_ws(" ", get(words, i), word))
    )


def _ngrams(words: Column) -> Column:
    return array_union(words, _bigrams(words))


def _max_template_containment(bigrams: Column, templates: Column) -> Column:
    """Return the highest fraction of any template's bigrams that appear in ``bigrams``."""
    scores = transform(
        templates,
        lambda template: try_divide(
            size(array_intersect(template, bigrams)), size(template)
        ),
    )
    return array_max(scores)


def _log_odds(model: LicenceModel, ngrams: Column) -> Column:
    """Compute per-class logits as the intercepts plus a sparse dot product with the weights.

    Spark map lookups are linear scans, so the weights are hash-bucketed into small maps.
    """
    buckets = [{} for _ in range(LOOKUP_BUCKETS)]
    for ngram, weights in model.weights.items():
        buckets[zlib.crc32(ngram.encode()) % LOOKUP_BUCKETS][ngram] = weights
    weight_table = _json_literal(buckets, "array<map<string, array<double>>>")

    def get_weights(ngram: Column) -> Column:
        return try_element_at(
            get(weight_table, (crc32(ngram) % LOOKUP_BUCKETS).cast("int")), ngram
        )

    weight_rows = transform(ngrams, get_weights)
    intercepts = _json_literal(model.intercepts, "array<double>")
    return aggregate(
        array_compact(weight_rows),
        intercepts,
        lambda total, row: zip_with(total, row, lambda a, b: a + b),
    )


def _relative_probabilities(model: LicenceModel, ngrams: Column) -> Column:
    """Return each class's calibrated probability divided by that of the most probable class."""
    return _bind_once(
        _log_odds(model, ngrams),
        lambda logits: transform(
            logits, lambda logit: exp((logit - array_max(logits)) / model.temperature)
        ),
    )


def _augment_notices(seed_df: DataFrame) -> DataFrame:
    """Generate intact and word-dropout variants of each seed text. Some unknown licences are held out entirely."""
    variant = col("variant")
    notice_index = col("number")

    def apply_dropout(word: Column, position: Column) -> Column:
        is_dropped = (variant % 2 == 1) & (
            xxhash64("text", variant, position) % WORD_DROPOUT_ONE_IN == 0
        )
        return when(is_dropped, "?").otherwise(word)

    is_unseen = (col("label") == UNKNOWN_LABEL) & (
        notice_index % HOLDOUT_ONE_IN == HOLDOUT_ONE_IN - 1
    )
    return seed_df.withColumn(
        "variant", explode(sequence(lit(0), lit(VARIANTS_PER_NOTICE - 1)))
    ).select(
        "label",
        (
            is_unseen
            | (variant >= VARIANTS_PER_NOTICE - VARIANTS_PER_NOTICE // HOLDOUT_ONE_IN)
        ).alias("held_out"),
        transform("words", apply_dropout).alias("words"),
    )


def _generate_hard_negatives(seed_df: DataFrame) -> DataFrame:
    """Build negatives by removing legal keywords from each seed text and separating the other words with placeholders.

    This simulates long paragraphs that contain the same words by chance.
    """
    non_legal_words = F.filter("words", lambda word: ~word.rlike(LEGAL_KEYWORD_PATTERN))
    separated_words = flatten(
        transform(non_legal_words, lambda word: array(word, lit("?")))
    )
    negatives = explode(array_repeat(separated_words, HARD_NEGATIVES_PER_NOTICE)).alias(
        "words"
    )
    return seed_df.select(
        lit(NONE_LABEL).alias("label"), lit(False).alias("held_out"), negatives
    )


def _sample_prose_negatives(
    docs: DataFrame, text_column: str, sample_size: int
) -> DataFrame:
    sample_df = draw(
        docs.select(text_or_empty(text_column).alias("text")),
        "text",
        sample_size,
        docs.count(),
    )
    lines = split("text", LINE_BREAK_PATTERN)
    sampled_line = _bind_once(
        lines,
        lambda all_lines: get(all_lines, pmod("lot", size(all_lines)).cast("int")),
    )
    prose_df = sample_df.withColumn("text", sampled_line).filter(
        ~col("text").rlike(LEGAL_KEYWORD_PATTERN)
    )
    held_out = (xxhash64("lot") % HOLDOUT_ONE_IN == 0).alias("held_out")
    return prose_df.select(
        lit(NONE_LABEL).alias("label"), held_out, _tokenize(col("text")).alias("words")
    )


def _calibrate(model: LicenceModel, holdout_df: DataFrame) -> LicenceModel:
    """Return the model with the temperature and ``unknown`` offset that minimize held-out log loss in a grid search."""
    grid_df = (
        holdout_df.select("label", _log_odds(model, col("grams")).alias("log_odds"))
        .withColumn("temperature", explode(lit(list(TEMPERATURES))))
        .withColumn("offset", explode(lit(list(UNKNOWN_OFFSETS))))
    )
    shifted = transform(
        "log_odds",
        lambda logit, label: logit
        + (label == UNKNOWN_LABEL).cast("int") * col("offset"),
    )
    scaled = transform(shifted, lambda logit: logit / col("temperature"))
    loss = log(
        aggregate(scaled, lit(0.0), lambda total, logit: total + exp(logit))
    ) - get(scaled, "label")
    losses_df = grid_df.groupBy("temperature", "offset").agg(avg(loss).alias("loss"))
    temperature, offset, _ = losses_df.orderBy("loss", "temperature", "offset").first()
    intercepts = [
        intercept + offset * (label == UNKNOWN_LABEL)
        for label, intercept in enumerate(model.intercepts)
    ]
    return replace(model, intercepts=intercepts, temperature=temperature)
