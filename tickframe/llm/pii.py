"""Personal data in texts, found by weak supervision with nothing but built-in functions."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm import label_model
from tickframe.llm.corpus import deduplicate_by_id, select_texts
from tickframe.llm.pii_labelers import KINDS, RECOGNIZERS
from tickframe.runtime import materialize, scratch_tables

LABELERS = ("regex", "gazetteer", "context")

_SHAPE_FEATURES = ("is_long", "has_separator", "opens_sentence", "follows_label")
_CONTEXT_CHARACTERS = 48
_MATCHES_SCHEMA = "ARRAY<STRUCT<value: STRING, gap: STRING>>"


@dataclass(frozen=True)
class SpanModel:
    """The estimated ``accuracies`` of the ``LABELERS``, and the span classifier's ``weights``."""

    accuracies: tuple[float, ...]
    weights: tuple[float, ...]

    def probability(self) -> Column:
        """The chance that a row of ``candidate_spans`` is personal data."""
        terms = (
            weight * feature
            for weight, feature in zip(self.weights, _feature_columns())
        )
        return 1 / (1 + F.exp(-sum(terms)))


def detect_pii(docs: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Each ``doc_id`` with its ``spans`` of personal data.

    A span has ``kind``, ``start``, ``end``, ``is_base`` and the classifier's ``probability``.
    Positions count code points, and ends are exclusive. Spans are in the order of ``KINDS``, then
    of their starts. Valid matches of the four base patterns always count, and invalid ones never.
    Any other candidate counts if the classifier gives it more than ``threshold``, unless it
    overlaps a base span. The classifier is fitted to all candidates of ``docs``.

    A null text is an empty one, with no spans. Rows without an id are left out and rows that share
    one count once, as in ``one_per_id``. An empty table gives an empty result. Texts of any length
    are read whole, and other columns are ignored, whatever their names.
    """
    texts = deduplicate_by_id(select_texts(docs))
    return _with_spans(texts, threshold).drop("text")


def redact_pii(docs: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Each ``doc_id`` and ``text``, with a tag such as ``[EMAIL]`` in place of every span."""
    found = _with_spans(deduplicate_by_id(select_texts(docs)), threshold)
    in_order = F.array_sort(
        "spans", lambda one, other: (one.start - other.start).cast("int")
    )

    def replace(done: Column, span: Column) -> Column:
        between = F.substr(
            "text", done.end + 1, F.greatest(span.start - done.end, F.lit(0))
        )
        tag = F.when(span.end > done.end, F.format_string("[%s]", F.upper(span.kind)))
        text = F.concat_ws("", done.text, between, tag)
        return F.struct(text.alias("text"), F.greatest(done.end, span.end).alias("end"))

    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("end"))
    text = F.aggregate(
        in_order,
        start,
        replace,
        lambda done: F.concat(done.text, F.substr("text", done.end + 1)),
    )
    return found.select("doc_id", text.alias("text"))


def extract_candidate_spans(texts: DataFrame) -> DataFrame:
    """Every match of every recognizer, with its place, the votes on it and its shape.

    No built-in function gives the positions of all matches. But the text is the matches and the
    gaps between them in turn, so their lengths add up to the positions.
    """
    found = {
        f"found_{index}": F.when(
            F.col("text").rlike(each.hint),
            F.regexp_extract_all("text", F.lit(each.pattern), 0),
        )
        for index, each in enumerate(RECOGNIZERS)
    }
    pairs = (
        F.when(F.size(name) > 0, F.arrays_zip(name, F.split("text", each.pattern)))
        for name, each in zip(found, RECOGNIZERS)
    )
    by_recognizer = F.array(*(pair.cast(_MATCHES_SCHEMA) for pair in pairs))
    matches = (
        texts.withColumns(found)
        .select("doc_id", F.posexplode(by_recognizer).alias("recognizer", "pairs"))
        .select("doc_id", "recognizer", F.posexplode("pairs").alias("number", "pair"))
        .filter(F.col("pair.value").isNotNull())
        .withColumn("before", F.right("pair.gap", F.lit(_CONTEXT_CHARACTERS)))
    )
    value = F.col("pair.value")
    before = F.col("before")
    described = matches.select(
        "doc_id",
        "recognizer",
        "number",
        F.length(value).alias("length"),
        F.length("pair.gap").alias("gap"),
        _dispatch_by_recognizer(lambda each: each.regex(value)).alias("regex"),
        _dispatch_by_recognizer(lambda each: each.gazetteer(value)).alias("gazetteer"),
        _dispatch_by_recognizer(lambda each: each.context(before)).alias("context"),
        (F.length(value) > 24).alias("is_long"),
        value.rlike("[ .-]").alias("has_separator"),
        before.rlike(r"(?:^|[.!?] |\n)\z").alias("opens_sentence"),
        before.rlike(r"""[:=][ "']*\z""").alias("follows_label"),
    )
    end = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy("doc_id", "recognizer").orderBy("number")
    )
    return described.select(
        "doc_id",
        _dispatch_by_recognizer(lambda each: each.kind).alias("kind"),
        (end - F.col("length")).alias("start"),
        end.alias("end"),
        _dispatch_by_recognizer(lambda each: each.is_base).alias("is_base"),
        *LABELERS,
        *_SHAPE_FEATURES,
    )


def fit_span_model(candidates: DataFrame) -> SpanModel:
    """Estimate the labelers' accuracies, and train the classifier on the soft labels that follow.

    Candidates with equal features are counted together. That leaves at most 3,456 rows, whatever
    the size of the corpus, and loses nothing that the fit could use.
    """
    features = _feature_columns()
    patterns = sorted(candidates.groupBy(F.array(*features)).count().collect())
    table = np.array([pattern for pattern, _ in patterns], float).reshape(
        -1, len(features)
    )
    counts = np.array([count for _, count in patterns], float)
    in_favour, against = np.hsplit(table[:, : 2 * len(LABELERS)], 2)
    accuracies = label_model.estimate_accuracies(in_favour - against, counts)
    # Recognizers propose generously, so a candidate that no labeler supports is a negative.
    targets = label_model.compute_posteriors(
        in_favour - against, accuracies
    ) * in_favour.any(axis=1)
    weights = label_model.fit_logistic(table, targets, counts)
    return SpanModel(tuple(accuracies.tolist()), tuple(weights.tolist()))


def _dispatch_by_recognizer(describe) -> Column:
    chosen = F.when(F.col("recognizer") == 0, describe(RECOGNIZERS[0]))
    for index, each in enumerate(RECOGNIZERS[1:], 1):
        chosen = chosen.when(F.col("recognizer") == index, describe(each))
    return chosen


def _feature_columns() -> list[Column]:
    """The classifier's 0/1 inputs, starting with the votes in favour and those against."""
    in_favour = [F.col(labeler).eqNullSafe(True) for labeler in LABELERS]
    against = [F.col(labeler).eqNullSafe(False) for labeler in LABELERS]
    kinds = [F.col("kind") == kind for kind in KINDS]
    facts = [
        *in_favour,
        *against,
        ~F.greatest(*in_favour),
        *kinds,
        *map(F.col, _SHAPE_FEATURES),
    ]
    return [fact.cast("int") for fact in facts]


def _with_spans(texts: DataFrame, threshold: float) -> DataFrame:
    with scratch_tables(texts.sparkSession) as store:
        candidates = store(extract_candidate_spans(texts))
        scored = candidates.withColumn(
            "probability", fit_span_model(candidates).probability()
        )
        is_likely = F.col("probability") > threshold
        accepted = scored.filter(
            F.when(F.col("is_base"), F.col("regex")).otherwise(is_likely)
        )
        span = F.struct("kind", "start", "end", "is_base", "probability").alias("span")
        ranked = F.struct(F.array_position(F.lit(list(KINDS)), F.col("kind")), span)
        listed = F.sort_array(F.collect_list(ranked))["span"].alias("spans")
        spans = materialize(
            _drop_base_overlaps(accepted).groupBy("doc_id").agg(listed), "pii"
        )
    return texts.join(spans, "doc_id", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def _drop_base_overlaps(spans: DataFrame) -> DataFrame:
    """The base spans, and the others that overlap none of them."""
    document = Window.partitionBy("doc_id")
    last_end = F.max(F.when(F.col("is_base"), F.col("end"))).over(
        document.orderBy("start")
    )
    backwards = document.orderBy(F.desc("start"))
    next_start = F.min(F.when(F.col("is_base"), F.col("start"))).over(backwards)
    overlaps = F.coalesce(
        (last_end > F.col("start")) | (next_start < F.col("end")), F.lit(False)
    )
    return spans.withColumn("overlaps", overlaps).filter("is_base OR NOT overlaps")
