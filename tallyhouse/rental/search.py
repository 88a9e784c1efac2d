"""Full-text search over film titles and descriptions.

Token positions are 1-based across the whole text and assigned before stop word removal to preserve token distances.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    desc,
    explode,
    get,
    inline_outer,
    lit,
    lower,
    map_from_entries,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallyhouse.functions.stemming import with_stems
from tallyhouse.functions.text import words
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.partitions import ensure_parallelism
from tallyhouse.plans.scratch import pin, scratch_scope
from tallyhouse.sources.literals import from_rows
from tallyhouse.sources.stored import read_stored_table, store_table

# Stop words for the unstemmed token index.
INDEX_STOP_WORDS = "a an and at by for from in is of on s the to who with".split()

# Snowball English stop words, for use with the Snowball stemmer.
ENGLISH_STOP_WORDS = """
    i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her hers herself
    it its itself they them their theirs themselves what which who whom this that these those am is are was were be
    been being have has had having do does did doing a an the and but if or because as until while of at by for with
    about against between into through during before after above below to from up down in out on off over under again
    further then once here there when where why how all any both each few more most other some such no nor not only
    own same so than too very s t can will just don should now
""".split()


def build_token_index(film: DataFrame) -> DataFrame:
    """Return one row per film and lowercase `token`, with its `occurrences` and comma-separated `positions`.

    Tokens are grouped within each film's row to avoid shuffling them.
    """
    return _tokenize_films(film, INDEX_STOP_WORDS).select(
        "film_id",
        col("term").alias("token"),
        size("positions").alias("occurrences"),
        _join_with_commas(col("positions")).alias("positions"),
    )


def build_lexeme_index(film: DataFrame) -> DataFrame:
    """Return the stem (`lexeme`) and `positions` of each distinct token per film, excluding English stop words.

    Tokens are deduplicated across films so that each is stemmed only once.
    """
    tokens = pin(_tokenize_films(film, ENGLISH_STOP_WORDS))
    stems = pin(_stem_terms(tokens.select("term").distinct()))
    return skew_aware_join(tokens, stems, "term").select(
        "film_id", "lexeme", "positions"
    )


def build_search_vectors(film: DataFrame) -> DataFrame:
    """Return each film's lexeme count (`lexemes`) and `search_vector`, e.g. `'battl':4 'dinosaur':2,7`."""
    occurrence = struct(col("lexeme").alias("term"), "position")
    occurrences = build_lexeme_index(film).withColumn("position", explode("positions"))
    grouped = _group_positions_by_term(
        occurrences.groupBy("film_id").agg(collect_list(occurrence).alias("hits"))
    )
    entries = transform(
        "terms",
        lambda entry: concat(
            lit("'"), entry["term"], lit("':"), _join_with_commas(entry["positions"])
        ),
    )
    vectors = grouped.select(
        "film_id",
        size("terms").alias("lexemes"),
        array_join(entries, " ").alias("search_vector"),
    )
    return (
        film.select("film_id")
        .join(vectors, "film_id", "left")
        .fillna({"lexemes": 0, "search_vector": ""})
    )


def select_searchable_text(film: DataFrame, translations: DataFrame) -> DataFrame:
    """Select each film's English `title` and `description`, or both originals if it has no translation row."""
    text_struct = struct("title", "description")
    translated = translations.select("film_id", text_struct.alias("english"))
    joined = film.select("film_id", text_struct.alias("own")).join(
        translated, "film_id", "left"
    )
    return joined.select("film_id", coalesce("english", "own").alias("texts")).select(
        "film_id", "texts.*"
    )


class SearchIndex:
    """An inverted index (`postings`: lexeme to films) and forward index (`films`: film to lexemes) in one directory."""

    def __init__(self, spark: SparkSession, index_dir: str):
        self.spark = spark
        self._postings = f"{index_dir}/postings"
        self._films = f"{index_dir}/films"

    def build(self, film: DataFrame) -> None:
        """Index film titles and descriptions, overwriting any existing index."""
        with scratch_scope():
            term_frequencies = (
                build_lexeme_index(film)
                .groupBy("lexeme", "film_id")
                .agg(F.sum(size("positions")).alias("hits"))
            )
            postings = store_table(
                term_frequencies.sortWithinPartitions("lexeme"), self._postings
            )
        frequency_map = map_from_entries(collect_list(struct("lexeme", "hits"))).alias(
            "hits"
        )
        store_table(
            postings.groupBy("film_id")
            .agg(frequency_map)
            .join(film.select("film_id", "title"), "film_id"),
            self._films,
        )

    def answer(self, searches: DataFrame) -> DataFrame:
        """For each distinct `phrase`, return the films containing all its lexemes, with total occurrences as `hits`.

        Phrases with the same lexemes are evaluated once, and only films containing the rarest lexeme are candidates.
        A phrase with no lexemes (e.g. only stop words) matches nothing.
        """
        return self._matches(
            pin(_extract_phrase_lexemes(searches)),
            read_stored_table(self.spark, self._postings),
        )

    def find(self, phrase: str) -> DataFrame:
        """Match a single phrase as in `answer`, sorted by `hits` descending. Reads only the postings of its lexemes."""
        parsed_query = pin(
            _extract_phrase_lexemes(from_rows(self.spark, [(phrase,)], "phrase string"))
        )
        query_lexemes = [
            lexeme for row in parsed_query.collect() for lexeme in row.wanted
        ]
        postings = read_stored_table(self.spark, self._postings).filter(
            col("lexeme").isin(query_lexemes)
        )
        return (
            self._matches(parsed_query, postings)
            .drop("phrase")
            .orderBy(desc("hits"), "film_id")
        )

    def _matches(self, phrases: DataFrame, postings: DataFrame) -> DataFrame:
        query_lexemes = (
            phrases.select("wanted").distinct().withColumn("lexeme", explode("wanted"))
        )
        doc_frequencies = skew_aware_join(
            query_lexemes, postings.groupBy("lexeme").count(), "lexeme", "left"
        )
        rarest_lexemes = pin(
            doc_frequencies.groupBy("wanted").agg(
                F.min(struct("count", "lexeme"))["lexeme"].alias("lexeme")
            )
        )
        candidates = skew_aware_join(
            postings.select("lexeme", "film_id"), rarest_lexemes, "lexeme"
        )

        # The sum is null if the film is missing any query lexeme.
        total_hits = aggregate(
            "wanted",
            lit(0).cast("bigint"),
            lambda acc, lexeme: acc + col("hits")[lexeme],
        )
        forward_index = read_stored_table(self.spark, self._films)
        scored = candidates.join(forward_index, "film_id").select(
            "wanted", "film_id", "title", total_hits.alias("hits")
        )
        return skew_aware_join(
            pin(scored.dropna(subset="hits")), phrases, "wanted"
        ).select("phrase", "film_id", "title", "hits")


def _extract_phrase_lexemes(searches: DataFrame) -> DataFrame:
    """Return each distinct `phrase` with its sorted lexemes as `wanted`, dropping phrases with no lexemes."""
    tokens = (
        searches.select("phrase")
        .distinct()
        .withColumn("term", explode(words(col("phrase"))))
    )
    terms = pin(
        tokens.withColumn("term", lower("term")).filter(
            ~col("term").isin(ENGLISH_STOP_WORDS)
        )
    )
    stemmed = skew_aware_join(
        terms, pin(_stem_terms(terms.select("term").distinct())), "term"
    )
    return stemmed.groupBy("phrase").agg(
        sort_array(collect_set("lexeme")).alias("wanted")
    )


def _tokenize_films(film: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Return `film_id`, `term` and `positions` for each distinct token per film, excluding stop words."""
    documents = ensure_parallelism(
        film.select("film_id", concat_ws(" ", "title", "description").alias("text")),
        "film_id",
    )
    tokens_with_positions = transform(
        words(col("text")),
        lambda word, index: struct(
            lower(word).alias("term"), (index + 1).alias("position")
        ),
    )
    occurrences = F.filter(
        tokens_with_positions, lambda token: ~token["term"].isin(*stop_words)
    )
    return (
        _group_positions_by_term(documents.select("film_id", occurrences.alias("hits")))
        .select("film_id", inline_outer("terms"))
        .dropna()
    )


def _group_positions_by_term(df: DataFrame) -> DataFrame:
    """Group each film's `hits` array of (term, position) into a sorted `terms` array of (term, positions)."""
    occurrences = col("hits")
    start_offsets = transform(
        occurrences,
        lambda token, i: when(
            ~token["term"].eqNullSafe(get(occurrences, i - 1)["term"]), i
        ),
    )

    def build_term_entry(start: Column, term_index: Column) -> Column:
        end = coalesce(get("starts", term_index + 1), size(occurrences))
        term_occurrences = F.slice(occurrences, start + 1, end - start)
        return struct(
            get(occurrences, start)["term"].alias("term"),
            term_occurrences["position"].alias("positions"),
        )

    return (
        df.withColumn("hits", sort_array(occurrences))
        .withColumn("starts", array_compact(start_offsets))
        .select("film_id", transform("starts", build_term_entry).alias("terms"))
    )


def _stem_terms(vocabulary: DataFrame) -> DataFrame:
    """Map each `term` to its `lexeme`. Terms containing digits are treated as codes and left unstemmed."""
    lexeme = when(col("term").rlike(r"\p{Nd}"), col("term")).otherwise(col("stem"))
    return with_stems(vocabulary, "term").select("term", lexeme.alias("lexeme"))


def _join_with_commas(numbers: Column) -> Column:
    return array_join(numbers.cast("array<string>"), ",")
