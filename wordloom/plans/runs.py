"""Entry points: one function per query, taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``
(``corpus_lines``, ``count_outputs``, ``passengers``).  Each function loads
what it reads and returns the query's lazy DataFrame with the library
defaults for its parameters; keyword arguments override them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordloom.functions.text import DEFAULT_FOLDERS
from wordloom.plans import approx, articles, collocations, next_words, people, phrases, run_changes, word_history, word_relations
from wordloom.plans import folder_queries as fqy
from wordloom.plans import jobs
from wordloom.plans import saved_counts as scq
from wordloom.plans import table_queries as tbq
from wordloom.plans import text_queries as tq
from wordloom.sources import corpus as corpus_files
from wordloom.sources.tables import fresh_dir, load_table


def corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line table of the corpus."""
    return load_table(spark, tables_dir, "corpus_lines")


def raw_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tq.raw_word_count(corpus_lines(spark, tables_dir))


def raw_word_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tq.raw_word_pairs(corpus_lines(spark, tables_dir))


def raw_word_stripes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tq.raw_word_stripes(corpus_lines(spark, tables_dir))


def bounded_token_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tq.bounded_token_count(corpus_lines(spark, tables_dir))


def bounded_token_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tq.bounded_token_pairs(corpus_lines(spark, tables_dir))


def bounded_token_stripes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tq.bounded_token_stripes(corpus_lines(spark, tables_dir))


def frequent_words(spark: SparkSession, tables_dir: str, min_count: int = 1000) -> DataFrame:
    return tq.frequent_words(corpus_lines(spark, tables_dir), min_count)


def exact_count_chained_pairs(spark: SparkSession, tables_dir: str, count: int = 1000) -> DataFrame:
    return tq.exact_count_chained_pairs(corpus_lines(spark, tables_dir), count)


def top_word_frequencies(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    return tq.top_word_frequencies(corpus_lines(spark, tables_dir), n)


def top_number_context_pairs(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    return tq.top_number_context_pairs(corpus_lines(spark, tables_dir), n)


def whitespace_token_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tq.whitespace_token_count(corpus_lines(spark, tables_dir))


def exact_count_words(spark: SparkSession, tables_dir: str, count: int = 1000) -> DataFrame:
    return tq.exact_count_words(corpus_lines(spark, tables_dir), count)


def exact_count_bigrams(spark: SparkSession, tables_dir: str, count: int = 1000) -> DataFrame:
    return tq.exact_count_bigrams(corpus_lines(spark, tables_dir), count)


def top_words(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    return tq.top_words(corpus_lines(spark, tables_dir), n)


def top_number_word_bigrams(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    return tq.top_number_word_bigrams(corpus_lines(spark, tables_dir), n)


def number_token_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tq.number_token_count(corpus_lines(spark, tables_dir))


def true_word_bigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tq.true_word_bigrams(corpus_lines(spark, tables_dir))


def top_bounded_tokens(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    return tq.top_bounded_tokens(corpus_lines(spark, tables_dir), n)


def top_chained_pairs(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    return tq.top_chained_pairs(corpus_lines(spark, tables_dir), n)


def count_of_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tq.count_of_counts(corpus_lines(spark, tables_dir))


def neighbor_relative_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tq.neighbor_relative_frequency(corpus_lines(spark, tables_dir))


def word_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tq.word_document_frequency(corpus_lines(spark, tables_dir))


def space_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tq.space_word_counts(corpus_lines(spark, tables_dir))


def number_context_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tq.number_context_pair_counts(corpus_lines(spark, tables_dir))


def tokens_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tq.tokens_raw(corpus_lines(spark, tables_dir))


def tokens_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tq.tokens_space(corpus_lines(spark, tables_dir))


def tokens_alnum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tq.tokens_alnum(corpus_lines(spark, tables_dir))


def tokens_nonword(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tq.tokens_nonword(corpus_lines(spark, tables_dir))


def tokens_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tq.tokens_whitespace(corpus_lines(spark, tables_dir))


# ---------------------------------------------------------------- folders


def word_counts_by_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fqy.word_counts_by_folder(corpus_lines(spark, tables_dir))


def top_words_per_folder(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    return fqy.top_words_per_folder(corpus_lines(spark, tables_dir), n)


def vocabulary_by_folder_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fqy.vocabulary_by_folder_prefix(corpus_lines(spark, tables_dir))


def top_words_by_folder_prefix(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    return fqy.top_words_by_folder_prefix(corpus_lines(spark, tables_dir), n)


def top_number_word_bigrams_by_folder_prefix(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    return fqy.top_number_word_bigrams_by_folder_prefix(corpus_lines(spark, tables_dir), n)


def selected_folders_top_words(spark: SparkSession, tables_dir: str, folders=None, n: int = 100) -> DataFrame:
    return fqy.selected_folders_top_words(corpus_lines(spark, tables_dir), DEFAULT_FOLDERS if folders is None else folders, n)


def threshold_suite_by_folder_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fqy.threshold_suite_by_folder_prefix(corpus_lines(spark, tables_dir))


# ---------------------------------------------------------------- passengers


def passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The passenger list."""
    return load_table(spark, tables_dir, "passengers")


def names_above_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tbq.names_above_mean(passengers(spark, tables_dir))


def names_above_mean_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tbq.names_above_mean_sql(passengers(spark, tables_dir))


def imputed_mean(spark: SparkSession, tables_dir: str, fill: float = 23) -> DataFrame:
    return tbq.imputed_mean(passengers(spark, tables_dir), fill)


def imputed_mean_fractional(spark: SparkSession, tables_dir: str, fill: float = 23) -> DataFrame:
    return tbq.imputed_mean_fractional(passengers(spark, tables_dir), fill)


def compare_cohort_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tbq.compare_cohort_means(passengers(spark, tables_dir))


def compare_imputed_cohort_means(spark: SparkSession, tables_dir: str, fill: float = 23) -> DataFrame:
    return tbq.compare_imputed_cohort_means(passengers(spark, tables_dir), fill)


def rows_above_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tbq.rows_above_mean(passengers(spark, tables_dir))


def with_mean_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tbq.with_mean_age(passengers(spark, tables_dir))


def survival_age_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tbq.survival_age_model(passengers(spark, tables_dir))


def survival_rates_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.survival_rates_by_group(passengers(spark, tables_dir))


def passenger_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.passenger_identity(passengers(spark, tables_dir))


def survival_prediction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.survival_prediction_job(passengers(spark, tables_dir), fresh_dir(spark, "survival_model"))


# ---------------------------------------------------------------- saved counts


def count_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of saved count files."""
    return load_table(spark, tables_dir, "count_outputs")


def rank_saved_counts(spark: SparkSession, tables_dir: str, run_id=None, n: int = 100) -> DataFrame:
    return scq.rank_saved_counts(count_outputs(spark, tables_dir), run_id, n)


def saved_count_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scq.saved_count_rejects(count_outputs(spark, tables_dir))


def merged_counts(spark: SparkSession, tables_dir: str, job: str = "word-count", runs=None) -> DataFrame:
    return scq.merged_counts(count_outputs(spark, tables_dir), job, runs)


def passenger_csv_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tbq.passenger_csv_load(passengers(spark, tables_dir), fresh_dir(spark, "passenger_csv"))


# ---------------------------------------------------------------- corpus files


def file_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_files.file_texts(corpus_lines(spark, tables_dir))


def corpus_text_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_files.corpus_text_load(corpus_lines(spark, tables_dir), fresh_dir(spark, "corpus_text"))


# ---------------------------------------------------------------- jobs


def corpus_report_job(spark: SparkSession, tables_dir: str, folders=None) -> DataFrame:
    return jobs.corpus_report_job(corpus_lines(spark, tables_dir), fresh_dir(spark, "corpus_report"), folders)


def raw_count_suite_job(spark: SparkSession, tables_dir: str, folders=None) -> DataFrame:
    return jobs.raw_count_suite_job(corpus_lines(spark, tables_dir), fresh_dir(spark, "raw_count_suite"), folders)


def bounded_count_suite_job(spark: SparkSession, tables_dir: str, folders=None) -> DataFrame:
    return jobs.bounded_count_suite_job(
        corpus_lines(spark, tables_dir), fresh_dir(spark, "bounded_count_suite"), folders
    )


def threshold_suite_job(spark: SparkSession, tables_dir: str, folders=None) -> DataFrame:
    return jobs.threshold_suite_job(corpus_lines(spark, tables_dir), fresh_dir(spark, "threshold_suite"), folders)


# ---------------------------------------------------------------- keyed tables


def merge_saved_counts(spark: SparkSession, tables_dir: str, job: str = "word-count", runs=None) -> DataFrame:
    return scq.merge_saved_counts(count_outputs(spark, tables_dir), fresh_dir(spark, "merged_counts"), job, runs)


def incremental_folder_counts_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fqy.incremental_folder_counts_upsert(corpus_lines(spark, tables_dir), fresh_dir(spark, "folder_counts"))


# ---------------------------------------------------------------- approximate


def approx_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_word_counts(corpus_lines(spark, tables_dir))


def approx_frequent_words(spark: SparkSession, tables_dir: str, min_count: int = 1000) -> DataFrame:
    return approx.approx_frequent_words(corpus_lines(spark, tables_dir), min_count)


def approx_top_words(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    return approx.approx_top_words(corpus_lines(spark, tables_dir), n)


def approx_distinct_words_by_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_words_by_folder(corpus_lines(spark, tables_dir))


# ---------------------------------------------------------------- flat stripes


def raw_neighbor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tq.raw_neighbor_counts(corpus_lines(spark, tables_dir))


def bounded_neighbor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tq.bounded_neighbor_counts(corpus_lines(spark, tables_dir))


def threshold_suite_by_folder_prefix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.threshold_suite_by_folder_prefix_job(corpus_lines(spark, tables_dir), fresh_dir(spark, "threshold_prefix"))


def top_neighbors(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return tq.top_neighbors(corpus_lines(spark, tables_dir), n)


def rank_saved_counts_job(spark: SparkSession, tables_dir: str, run_id=None, n: int = 100) -> DataFrame:
    return scq.rank_saved_counts_job(count_outputs(spark, tables_dir), fresh_dir(spark, "ranked_counts"), run_id, n)


def chained_pair_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tq.chained_pair_document_frequency(corpus_lines(spark, tables_dir))


def collocation_job(spark: SparkSession, tables_dir: str, min_score: float = 10.83) -> DataFrame:
    return collocations.collocation_job(corpus_lines(spark, tables_dir), fresh_dir(spark, "collocations"), min_score)


def neighbor_counts_by_folder_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collocations.neighbor_counts_by_folder_prefix(corpus_lines(spark, tables_dir))


# ---------------------------------------------------------------- dumps and their past


def article_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return articles.article_load_job(load_table(spark, tables_dir, "dump_lines"), fresh_dir(spark, "articles"))


def article_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return articles.article_index_job(load_table(spark, tables_dir, "dump_lines"), fresh_dir(spark, "article_index"))


def article_topics_job(spark: SparkSession, tables_dir: str, topics: int = 10) -> DataFrame:
    return articles.article_topics_job(load_table(spark, tables_dir, "dump_lines"), fresh_dir(spark, "article_topics"), topics)


def word_count_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_history.word_count_history_job(corpus_lines(spark, tables_dir), fresh_dir(spark, "word_history"))


def saved_run_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_changes.saved_run_changes_job(load_table(spark, tables_dir, "run_series"), fresh_dir(spark, "run_changes"))


def next_word_model_job(spark: SparkSession, tables_dir: str, held_out: str = "AK") -> DataFrame:
    return next_words.next_word_model_job(load_table(spark, tables_dir, "prose_lines"), fresh_dir(spark, "next_words"), held_out)


def recurring_phrases_job(spark: SparkSession, tables_dir: str, min_count: int = 10) -> DataFrame:
    return phrases.recurring_phrases_job(load_table(spark, tables_dir, "prose_lines"), fresh_dir(spark, "phrases"), min_count)


def word_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_relations.word_groups_job(load_table(spark, tables_dir, "prose_lines"), fresh_dir(spark, "word_groups"))


def misspelling_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_relations.misspelling_job(load_table(spark, tables_dir, "prose_lines"), fresh_dir(spark, "misspellings"))
