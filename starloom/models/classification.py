"""Predict an article's product group from its name and description using naive Bayes.

The model consists only of counts, so subtracting a product's own counts gives exact leave-one-out
predictions. This keeps a mislabelled product's label from leaking into its own prediction.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    exp,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    ln,
    log1p,
    lower,
    map_from_entries,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from starloom.operators.joins import KeySource, fits_broadcast, lookup
from starloom.plans.dimensions import build_dim_article, product_key
from starloom.scratch import materialize
from starloom.sources.feeds import Feeds

SMOOTHING = 0.05

# Sentinel word appended to every text, so that its counts give the per-group totals.
_ANY_TEXT = ""
_TEXT_KEYS = ["product", "digest"]


def _extract_distinct_words() -> Column:
    text = lower(concat_ws(" ", "prod_name", "detail_desc"))
    return array_distinct(regexp_extract_all(text, lit(r"\p{L}[\p{L}\p{M}]*+"), 0))


def _join_word_counts(
    occurrences: DataFrame, word_counts: DataFrame, key_source: KeySource
) -> DataFrame:
    """Join word occurrences to their per-group counts, with the result partitioned by text.

    Occurrences fan out to one row per group only after their last shuffle.
    """
    if fits_broadcast(word_counts):
        return occurrences.repartition(*_TEXT_KEYS).join(broadcast(word_counts), "word")
    counts = collect_list(struct("group", "texts", "words")).alias("counts")
    with_counts = lookup(
        occurrences,
        word_counts.groupBy("word").agg(counts),
        "word",
        key_source=key_source,
    )
    return with_counts.repartition(*_TEXT_KEYS).select(
        *occurrences.columns, inline("counts")
    )


def _compute_log_scores(texts: DataFrame) -> DataFrame:
    """Compute each text's log score for every group that contains at least one other product."""
    occurrences = texts.select(
        *_TEXT_KEYS,
        "groups",
        size("words").alias("length"),
        explode(array_append("words", _ANY_TEXT)).alias("word"),
    )
    labelled_words = occurrences.withColumn("group", explode("groups"))
    count_aggs = [count("*").alias("texts"), F.sum("length").alias("words")]
    word_counts = materialize(
        labelled_words.groupBy("word", "group").agg(*count_aggs), "word-counts"
    )
    vocab_size = occurrences.select("word").distinct().count()

    own_counts = labelled_words.groupBy("product", "word", "group").agg(
        struct(*count_aggs).alias("tally")
    )
    own_counts = own_counts.groupBy("product", "word").agg(
        map_from_entries(collect_list(struct("group", "tally"))).alias("own")
    )
    with_own_counts = lookup(
        occurrences, materialize(own_counts, "own-counts"), ["product", "word"], "left"
    )
    with_counts = _join_word_counts(
        with_own_counts, word_counts, KeySource(occurrences, "word")
    )
    own_group_counts = try_element_at("own", col("group"))
    other_texts = col("texts") - zeroifnull(own_group_counts["texts"])
    other_words = col("words") - zeroifnull(own_group_counts["words"])
    is_prior = col("word") == _ANY_TEXT
    prior = ln(other_texts) - col("length") * ln(other_words + SMOOTHING * vocab_size)
    word_score = when(is_prior, 0.0).otherwise(log1p(other_texts / SMOOTHING))
    # Round so that floating-point summation order does not affect tie-breaking.
    score = F.round(
        F.max(when(is_prior & (other_texts > 0), prior)) + F.sum(word_score), 9
    )
    return (
        with_counts.groupBy(*_TEXT_KEYS, "group")
        .agg(score.alias("score"))
        .where(isnotnull("score"))
    )


def predict_product_groups(articles: DataFrame) -> DataFrame:
    """Return the most likely group and its probability for each row of the article dimension."""
    tokenized = articles.select(
        "article_id",
        "product_group_name",
        product_key().alias("product"),
        _extract_distinct_words().alias("words"),
    )
    tokenized = materialize(tokenized.withColumn("digest", xxhash64("words")), "words")
    # A product's variants usually share a text, so deduplicate to count and score it only once.
    texts = tokenized.groupBy(*_TEXT_KEYS).agg(
        F.min("words").alias("words"), collect_set("product_group_name").alias("groups")
    )
    ranked_groups = sort_array(collect_list(struct("score", "group")), asc=False)
    rankings = (
        _compute_log_scores(materialize(texts, "texts"))
        .groupBy(*_TEXT_KEYS)
        .agg(ranked_groups.alias("contest"))
    )
    top_group = get("contest", 0)
    softmax_denominator = aggregate(
        "contest.score", lit(0.0), lambda acc, x: acc + exp(x - top_group["score"])
    )
    suggestions = rankings.select(
        *_TEXT_KEYS,
        top_group["group"].alias("suggested_group"),
        (1 / softmax_denominator).alias("confidence"),
    )
    return lookup(
        tokenized, materialize(suggestions, "suggestions"), _TEXT_KEYS, "left"
    ).select("article_id", "product_group_name", "suggested_group", "confidence")


def product_group_suggestion(spark: SparkSession, feeds_folder: str) -> DataFrame:
    """Suggest a product group per staged article, to fill missing groups and flag wrong ones."""
    return predict_product_groups(
        build_dim_article(Feeds.in_folder(spark, feeds_folder).articles)
    )
