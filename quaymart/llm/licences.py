"""Detect licence notices with a trained paragraph classifier, using only built-in DataFrame functions.

A logistic regression over sparse word unigrams and bigrams classifies each paragraph as a licence family or unknown.
A second regression, fitted on held-out examples, calibrates the probability of unknown (Platt scaling). A prediction
is confirmed only if the paragraph also contains most of the bigrams of one of the family's templates.
"""

import json
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_position,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    exp,
    explode,
    from_json,
    get,
    inline,
    lit,
    lower,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    stack,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from quaymart.llm.corpus import DOCUMENT_KEY, select_keyed_texts, store
from quaymart.llm.licence_notices import HARD_NEGATIVES, build_templates
from quaymart.operators.joins import lookup_join

UNKNOWN = "unknown"
# Split at blank lines and after lines that end a sentence, so a line-wrapped notice stays in one paragraph.
_PARAGRAPH_END = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)"
# Stop words are excluded from unigrams but kept in bigrams.
_STOP_WORDS = "a an and are as at be by for from in is it no of on or that the this to with".split()
_VARIANTS = 12
_DROPPED_PERCENT = 12
_CALIBRATION_FOLDS = 4


class LicenceScanner:
    """Licence family classifier trained on the `(family, text)` templates in `notices`, with negatives from `docs`.

    Positive examples are the templates, augmented with word dropout. `UNKNOWN` examples come from `HARD_NEGATIVES`
    and up to `max_negative_samples` hash-sampled paragraphs of `docs` that match no template. The vocabulary is built
    from the templates and hard negatives only, so the model size is independent of the corpus.
    """

    def __init__(
        self,
        docs: DataFrame,
        notices: Sequence[tuple[str, str]] = tuple(build_templates()),
        *,
        max_negative_samples: int = 1000,
        min_similarity: float = 0.7,
    ):
        spark = docs.sparkSession
        self._min_similarity = min_similarity
        self._classes = [UNKNOWN, *sorted({family for family, _ in notices})]
        labelled = _create_literal_df(
            spark,
            [*notices, *((UNKNOWN, text) for text in HARD_NEGATIVES)],
            "family",
            "text",
        )
        ngrams = labelled.select(
            "family",
            "text",
            *(column.alias(name) for name, column in _hash_ngrams().items()),
        )
        ngrams = ngrams.collect()
        feature_ids = {
            ngram: i
            for i, ngram in enumerate(
                sorted({g for row in ngrams for g in row.singles + row.pairs})
            )
        }
        indexed_ngrams = posexplode(_array_literal(list(feature_ids), "bigint")).alias(
            "feature", "gram"
        )
        self._vocabulary = _create_single_row_df(spark).select(indexed_ngrams)
        templates = [
            {
                "family": row.family,
                "text": row.text,
                "pairs": [feature_ids[bigram] for bigram in row.pairs],
            }
            for row in ngrams
            if row.family != UNKNOWN
        ]
        self._templates = _array_literal(
            templates, "struct<family: string, text: string, pairs: array<int>>"
        )
        self._fit(
            self._examples(labelled, docs, max_negative_samples), len(feature_ids)
        )

    def paragraphs(self, docs: DataFrame) -> DataFrame:
        """Return paragraphs with a licence probability >= 0.5, keyed by `DOCUMENT_KEY` and zero-based `paragraph`.

        Each row has the predicted `family`, the calibrated `probability` that it is not unknown, the family's nearest
        `template`, the `similarity` (fraction of that template's bigrams found in the paragraph), and a `confirmed`
        flag that is true if the similarity is at least `min_similarity`.
        """
        exploded = posexplode(split("text", _PARAGRAPH_END)).alias("paragraph", "text")
        paragraphs = select_keyed_texts(docs).select(*DOCUMENT_KEY, exploded)
        scored = self._scored(self._featured(paragraphs, [*DOCUMENT_KEY, "paragraph"]))
        probability = 1 / (1 + exp(-(self._slope * col("margin") + self._offset)))
        candidates = scored.withColumn("probability", probability).filter(
            col("probability") >= 0.5
        )
        family_templates = F.filter(
            self._templates, lambda template: template["family"] == col("predicted")
        )
        return candidates.withColumn(
            "nearest", _find_nearest_template(family_templates)
        ).select(
            *DOCUMENT_KEY,
            "paragraph",
            col("predicted").alias("family"),
            "probability",
            "nearest.template",
            "nearest.similarity",
            (col("nearest.similarity") >= self._min_similarity).alias("confirmed"),
        )

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, sorted confirmed `licences` and all `paragraphs` results as `findings` for each input row.

        Both arrays are empty if the text is null, empty or contains no notice. Duplicate rows and rows with a null id
        are classified by their own text.
        """
        matches = self.paragraphs(docs)
        finding = struct(*matches.drop(*DOCUMENT_KEY).columns)
        doc_findings = matches.groupBy(DOCUMENT_KEY).agg(
            sort_array(collect_list(finding)).alias("findings")
        )
        doc_findings = store(doc_findings, "licence-findings")
        joined = lookup_join(
            select_keyed_texts(docs).drop("text"),
            doc_findings,
            DOCUMENT_KEY,
            "left",
            null_safe=True,
        )
        findings = coalesce("findings", array())
        licences = array_sort(
            array_distinct(F.filter(findings, lambda x: x["confirmed"])["family"])
        )
        return joined.select(
            "doc_id", licences.alias("licences"), findings.alias("findings")
        )

    def _featured(self, paragraphs: DataFrame, key_cols: list[str]) -> DataFrame:
        """Extract the vocabulary `features` found in `text`, grouped by `key_cols`.

        Texts with no in-vocabulary n-grams produce no row and are treated as unknown.
        """
        tokenised = paragraphs.select(*key_cols, _tokenise(col("text")).alias("words"))
        exploded = tokenised.select(
            *key_cols, "words", posexplode_outer("words").alias("place", "word")
        )
        unigram = xxhash64("word")
        bigram = xxhash64("word", lit(" "), get("words", col("place") + 1))
        ngrams = exploded.select(
            *key_cols, stack(lit(2), unigram, bigram).alias("gram")
        )
        matched = ngrams.join(broadcast(self._vocabulary), "gram")
        return matched.groupBy(key_cols).agg(
            sort_array(collect_set("feature")).alias("features")
        )

    def _examples(
        self, labelled: DataFrame, docs: DataFrame, max_negative_samples: int
    ) -> DataFrame:
        """Build the training and calibration examples, with `features`, class `label` and `fold` columns."""
        variants = labelled.withColumn(
            "variant", explode(sequence(lit(0), lit(_VARIANTS - 1)))
        )

        def should_keep_word(_: Column, index: Column) -> Column:
            return (col("variant") < 2) | (
                pmod(xxhash64("text", "variant", index), 100) >= _DROPPED_PERCENT
            )

        variant_text = array_join(
            F.filter(_tokenise(col("text")), should_keep_word), " "
        )
        augmented = variants.select(
            xxhash64("text", "variant").alias("example"),
            "family",
            variant_text.alias("text"),
        )

        sample = (
            docs.select(xxhash64("doc_id").alias("example"))
            .distinct()
            .orderBy("example")
            .limit(max_negative_samples)
        )
        max_hash = sample.agg(F.max("example")).first()[0]
        paragraphs = split("text", _PARAGRAPH_END)
        negatives = docs.select(xxhash64("doc_id").alias("example"), "text").filter(
            col("example") <= max_hash
        )
        paragraph = get(paragraphs, pmod("example", size(paragraphs)).cast("int"))
        negatives = negatives.groupBy("example").agg(
            lit(UNKNOWN).alias("family"), F.min(paragraph).alias("text")
        )

        matches_no_template = (
            _find_nearest_template(self._templates)["similarity"] < self._min_similarity
        )
        examples = self._featured(
            augmented.unionByName(negatives), ["example", "family"]
        )
        examples = examples.filter((col("family") != UNKNOWN) | matches_no_template)
        label = array_position(lit(self._classes), col("family")) - 1
        fold = pmod("example", _CALIBRATION_FOLDS)
        # A single sorted partition makes training deterministic, and holds a few thousand rows at any corpus size.
        ordered = examples.repartition(1).sortWithinPartitions("example")
        return store(
            ordered.select("features", label.alias("label"), fold.alias("fold")),
            "licence-examples",
        )

    def _fit(self, examples: DataFrame, n_features: int) -> None:
        feature_ids = sequence(lit(0), lit(n_features - 1))
        multi_hot = transform(
            feature_ids,
            lambda feature_id: array_contains("features", feature_id).cast("double"),
        )
        training = examples.filter(col("fold") > 0).select(
            "label", array_to_vector(multi_hot).alias("features")
        )
        model = LogisticRegression(
            family="multinomial", regParam=1e-3, standardization=False, maxIter=25
        ).fit(training)
        self._weights = _array_literal(
            model.coefficientMatrix.toArray().T.tolist(), "array<double>"
        )
        self._intercepts = _array_literal(
            model.interceptVector.toArray().tolist(), "double"
        )

        held_out = self._scored(examples.filter(col("fold") == 0))
        is_licence = (col("label") > 0).cast("int").alias("label")
        platt = LogisticRegression(regParam=1e-3, maxIter=10)
        calibration = platt.fit(
            held_out.select(
                is_licence, array_to_vector(array("margin")).alias("features")
            )
        )
        self._slope, self._offset = (
            float(calibration.coefficients[0]),
            calibration.intercept,
        )

    def _scored(self, featurised: DataFrame) -> DataFrame:
        """Add the most likely family as `predicted`, and its logit minus the `UNKNOWN` logit as `margin`."""

        def add_weights(logits: Column, feature_id: Column) -> Column:
            return zip_with(
                logits, self._weights[feature_id], lambda logit, weight: logit + weight
            )

        def predict_family(logits: Column) -> Column:
            family_logits = F.slice(logits, 2, len(self._classes))
            predicted = lit(self._classes)[
                array_position(family_logits, array_max(family_logits)).cast("int")
            ]
            return struct(
                predicted.alias("predicted"),
                (array_max(family_logits) - logits[0]).alias("margin"),
            )

        prediction = aggregate(
            "features", self._intercepts, add_weights, predict_family
        )
        return featurised.select("*", inline(array(prediction)))


def _tokenise(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"[a-z0-9\x{C0}-\x{1FFF}]+"), 0)


def _hash_ngrams() -> dict[str, Column]:
    """Return the hashes of the distinct word unigrams (`singles`) and bigrams (`pairs`) in the `text` column."""
    words = _tokenise(col("text"))
    next_words = F.slice(words, 2, size(words))
    bigrams = zip_with(
        words, next_words, lambda x, y: when(y.isNotNull(), xxhash64(x, lit(" "), y))
    )
    unigrams = transform(
        array_except(words, lit(_STOP_WORDS)), lambda word: xxhash64(word)
    )
    return {"singles": unigrams, "pairs": array_distinct(array_compact(bigrams))}


def _find_nearest_template(candidates: Column) -> Column:
    """Return the `similarity` and text of the `template` with the highest fraction of its bigrams in `features`."""

    def score_template(template: Column) -> Column:
        n_bigrams = size(template["pairs"])
        containment = try_divide(
            size(array_intersect(template["pairs"], "features")), n_bigrams
        )
        return struct(
            containment.alias("similarity"),
            n_bigrams.alias("size"),
            template["text"].alias("template"),
        )

    return array_max(transform(candidates, score_template))


def _array_literal(values: list, element_type: str) -> Column:
    """Build an array as a single constant in the query plan, rather than one expression per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def _create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[str]], *column_names: str
) -> DataFrame:
    fields = ", ".join(f"{name}: string" for name in column_names)
    records = [dict(zip(column_names, row, strict=True)) for row in rows]
    return _create_single_row_df(spark).select(
        inline(_array_literal(records, f"struct<{fields}>"))
    )


def _create_single_row_df(spark: SparkSession) -> DataFrame:
    return spark.range(0, 1, numPartitions=1)
