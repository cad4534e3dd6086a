"""Topic modelling per rating cohort, and topic-based reason labels for reviews."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.factorization import factorize, with_loadings
from marketlens.operators.terms import (
    DOCUMENT_KEY,
    TOP_TERMS,
    count_cohort_documents,
    build_rating_cohorts,
    reason_label,
    build_term_vectors,
    build_vocabulary,
)
from marketlens.operators.warehouse import REVIEW_KEY
from marketlens.session import materialize

NO_REASON = "No Comment / Neutral"

_TERM_SCHEMA = pa.schema(
    {
        "cohort": pa.string(),
        "topic": pa.int32(),
        "term": pa.string(),
        "weight": pa.float64(),
        "term_rank": pa.int32(),
        "theme": pa.string(),
    }
)


@dataclass(frozen=True)
class TopicModel:
    """Fitted topics for the `cohorts` that met the minimum size, and document vectors for all cohorts."""

    vectors: DataFrame
    known_terms: pd.DataFrame
    factors: dict[str, np.ndarray]
    cohorts: list[str]
    topic_count: int

    def topic_terms(self) -> DataFrame:
        """Return each topic's `weight` for every vocabulary term, ranked by descending weight."""
        return self._ranked_terms().drop("theme")

    def assignments(self) -> DataFrame:
        """Return each modelled review's topic weights and dominant topic, with its top terms and reason."""
        documents = self.vectors.where(F.col("cohort").isin(self.cohorts))
        doc_topics = with_loadings(
            documents, self.factors, self.topic_count, "topic_weights"
        )
        dominant_topic = (
            F.array_position("topic_weights", F.array_max("topic_weights")) - 1
        )
        top_terms = F.sort_array(F.collect_list(F.struct("term_rank", "term", "theme")))
        summaries = (
            self._ranked_terms(TOP_TERMS)
            .groupBy("cohort", "topic")
            .agg(top_terms.alias("top"))
        )
        return (
            doc_topics.withColumn("topic", dominant_topic.cast("int"))
            .join(summaries, ["cohort", "topic"], "left")
            .select(
                *DOCUMENT_KEY,
                "topic_weights",
                "topic",
                F.coalesce("top.term", F.array().cast("array<string>")).alias(
                    "top_terms"
                ),
                reason_label("top.theme").alias("reason"),
            )
        )

    def with_reason(self, reviews: DataFrame) -> DataFrame:
        """Add `cohort` and `satisfaction_reason` to deduplicated reviews, including unmodelled ones."""
        unmodelled = self.vectors.where(~F.col("cohort").isin(self.cohorts)).select(
            *DOCUMENT_KEY
        )
        reasons = (
            self.assignments()
            .select(*DOCUMENT_KEY, "reason")
            .unionByName(unmodelled, True)
        )
        return reviews.join(reasons, list(REVIEW_KEY), "left").select(
            *reviews.columns,
            "cohort",
            F.coalesce("reason", F.lit(NO_REASON)).alias("satisfaction_reason"),
        )

    def _ranked_terms(self, top_n: int | None = None) -> DataFrame:
        tables = [_TERM_SCHEMA.empty_table()]
        for cohort, topic_term_matrix in self.factors.items():
            terms = self.known_terms[self.known_terms["cohort"] == cohort]
            for topic, weights in enumerate(topic_term_matrix):
                ranked = (
                    terms.assign(topic=topic, weight=weights[terms["term_id"]])
                    .sort_values(["weight", "term"], ascending=[False, True])
                    .assign(term_rank=range(1, len(terms) + 1))
                )
                tables.append(pa.Table.from_pandas(ranked[:top_n], _TERM_SCHEMA, False))
        return self.vectors.sparkSession.createDataFrame(
            pa.concat_tables(tables).combine_chunks()
        )


def fit_topics(
    reviews: DataFrame,
    lexicon: DataFrame,
    topic_count: int = 4,
    min_cohort_size: int = 10,
) -> TopicModel:
    """Factorise the full TF-IDF matrix of each cohort with at least `min_cohort_size` reviews."""
    documents = materialize(build_rating_cohorts(reviews))
    vocabulary = build_vocabulary(documents, lexicon)
    vectors = materialize(
        build_term_vectors(documents, vocabulary).select(
            *DOCUMENT_KEY,
            F.col("cohort").alias("matrix"),
            F.col("terms.term_id").alias("columns"),
            F.col("terms.weight").alias("values"),
        )
    )
    eligible_cohorts = count_cohort_documents(vectors).where(
        F.col("cohort_size") >= min_cohort_size
    )
    cohorts = sorted(row.cohort for row in eligible_cohorts.collect())
    terms = vocabulary.to_pandas()
    vocab_sizes = (
        terms.loc[terms["cohort"].isin(cohorts), "cohort"].value_counts().to_dict()
    )
    return TopicModel(
        vectors,
        terms,
        factorize(vectors, vocab_sizes, topic_count),
        cohorts,
        topic_count,
    )
