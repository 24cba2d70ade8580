"""Plain queries as rows of weighted terms: `qid`, `term` and the weight `q`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexloom.functions.arrays import unnest
from lexloom.functions.numeric import or_zero
from lexloom.functions.tokens import lower_case
from lexloom.operators.analysis import Analyzer
from lexloom.operators.joins import Lookup


def prepare_queries(topics: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return the distinct terms of each `query_text`; `q` is the term count divided by the query's maximum count.

    `ord` is the position of the term's first occurrence.
    """
    analysed = analyzer.with_terms(topics, "qid", analyzer.tokens(F.col("query_text")))
    terms = unnest(analysed, F.col("terms"), "term", "qid").repartition("qid")
    term_counts = terms.groupBy("qid", "term").agg(
        F.count("*").alias("q"), F.min("ord").alias("ord")
    )
    return Lookup(scale_weights(term_counts)).table


def scale_weights(queries: DataFrame) -> DataFrame:
    """Divide each query's weights by their maximum, or set them to 0 if the maximum is 0."""
    max_weight = F.max("q").over(Window.partitionBy("qid"))
    return queries.withColumn("q", or_zero(F.try_divide("q", max_weight)))


def add_weights(queries: DataFrame, expansion_terms: DataFrame) -> DataFrame:
    """Merge weighted terms into queries, summing the weights per term; `added` flags the new terms."""
    original_terms = queries.select("qid", "term", "q", F.lit(False).alias("added"))
    all_terms = original_terms.union(
        expansion_terms.select("qid", "term", "q", F.lit(True))
    ).repartition("qid")
    return all_terms.groupBy("qid", "term").agg(
        F.sum("q").alias("q"), F.every("added").alias("added")
    )


def add_word_forms(
    queries: DataFrame, forms: DataFrame, weight_factor: float = 0.5
) -> DataFrame:
    """Add the terms that share a stem with a query term, at `weight_factor` times that term's weight.

    `forms` has the columns term and stem. Terms already in the query keep their weight.
    """
    forms = forms.select("term", "stem").dropna().distinct()
    stems = (
        queries.join(forms, "term").groupBy("qid", "stem").agg(F.max("q").alias("q"))
    )
    variants = (
        stems.join(forms, "stem")
        .groupBy("qid", "term")
        .agg((F.max("q") * weight_factor).alias("q"))
    )
    return add_weights(queries, variants.join(queries, ["qid", "term"], "left_anti"))


def strip_operators(text: Column) -> Column:
    """Strip other search engines' query syntax, leaving plain words.

    Removes punctuation, operator symbols and the words 'and' and 'or', and reduces 'field:word' to 'word'.
    """

    def strip_field_prefix(word: Column) -> Column:
        value = F.coalesce(F.get(F.split(word, ":"), 1), word)
        return F.when(word.endswith(":"), F.replace(word, F.lit(":"))).otherwise(value)

    cleaned = F.regexp_replace(
        lower_case(F.coalesce(text, F.lit(""))), r"""[()"'?,.]""", " "
    )
    words = F.transform(
        F.split(F.regexp_replace(cleaned, r"[+\[\]]", ""), " "), strip_field_prefix
    )
    return F.array_join(F.filter(words, lambda word: ~word.isin("and", "or")), " ")
