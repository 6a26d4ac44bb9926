"""License notice detection using an exact containment join (PPJoin; Xiao et al., 2008).

Texts are split into blocks. Blocks and templates are represented as sets of tokens (word trigrams).
A block matches a template if it contains at least a given fraction of the template's tokens.

With tokens sorted by ascending block frequency across the corpus, a matching block must contain one
of the template's rarest tokens (prefix filter), have enough tokens (length filter), and have enough
remaining after the matched token (positional filter). Candidates are then verified by exact overlap.
Common phrases therefore generate no candidates. Only built-in Spark functions are used, and texts
are never shuffled, only the tokens that occur in a template.
"""

from collections.abc import Mapping, Sequence
from string import ascii_lowercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.llm.license_notices import NOTICES
from eddyline.llm.tables import row_key, scratch, stored
from eddyline.llm.tasks import sanitize_text
from eddyline.operators.joins import lookup_join

# Java regex uses a lookup table for individually listed characters. Ranges are several times slower.
SEPARATORS = "".join(
    rf"\x{n:02X}" for n in range(128) if chr(n) not in ascii_lowercase + digits
)
WORD_PATTERN = f"[^{SEPARATORS}]+"
# A block ends at a blank line or a newline after sentence-ending punctuation, not at a line wrap.
BLOCK_END_PATTERN = r"\n(?:(?<=[.!?]\r?\n)|[ \t\r]*\n)"
WORDS_PER_TOKEN = 3


def tokenize_words(text: Column) -> Column:
    """Split text into lowercased runs of ASCII letters, digits and non-ASCII characters."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def find_phrase_positions(words: Column, phrases: Mapping[str, str]) -> Column:
    """Return an array with the ``label`` and zero-based ``start`` of each phrase match in ``words``."""

    def find_occurrences(phrase: str, label: str) -> Column:
        phrase_words = phrase.split()

        def matches_at(pos: Column) -> Column:
            return (words[pos] == phrase_words[0]) & (
                F.slice(words, pos + 1, len(phrase_words)) == F.lit(phrase_words)
            )

        starts = F.filter(F.sequence(F.lit(0), F.size(words) - 1), matches_at)
        occurrences = F.transform(
            starts,
            lambda pos: F.struct(F.lit(label).alias("label"), pos.alias("start")),
        )
        return F.when(F.array_contains(words, phrase_words[0]), occurrences).otherwise(
            F.array()
        )

    return F.concat(
        *(find_occurrences(phrase, label) for phrase, label in phrases.items())
    )


def build_template_table(
    spark: SparkSession, notices: Mapping[str, Sequence[str]] = NOTICES
) -> DataFrame:
    """Build a (``label``, ``text``) DataFrame from a mapping of labels to notice texts."""
    rows = [
        F.struct(F.lit(label).alias("label"), F.lit(text).alias("text"))
        for label, texts in notices.items()
        for text in texts
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))


def _tokens(df: DataFrame, *keys: str) -> DataFrame:
    """Explode ``text`` into one row per token, including duplicates."""
    # Using a generator stops Spark from re-tokenizing the text at every reference to the words.
    tokenized = df.select(
        *keys, F.explode(F.array(tokenize_words(F.col("text")))).alias("words")
    )
    words_sql = ", ".join(f"words[at + {offset}]" for offset in range(WORDS_PER_TOKEN))
    return (
        tokenized.filter(F.size("words") >= WORDS_PER_TOKEN)
        .withColumn(
            "at", F.expr(f"explode(sequence(0, size(words) - {WORDS_PER_TOKEN}))")
        )
        .selectExpr(*keys, f"concat_ws(' ', {words_sql}) AS token")
    )


def _collect_tokens_by_rarity(tokens: DataFrame, *keys: str) -> DataFrame:
    rarest_first = F.sort_array(F.collect_set(F.struct("n_blocks", "token")))["token"]
    return tokens.groupBy(*keys).agg(rarest_first.alias("tokens"))


def _matches(docs: DataFrame, templates: DataFrame, min_percent: int) -> DataFrame:
    """Return the block-template pairs whose containment is at least ``min_percent`` percent."""
    templates = templates.filter("label IS NOT NULL").withColumn(
        "template", sanitize_text()
    )
    template_tokens = _tokens(
        templates.withColumn("text", F.col("template")), "label", "template"
    )
    blocks = docs.select(row_key(), sanitize_text().alias("text")).select(
        "row_key",
        F.posexplode(F.split("text", BLOCK_END_PATTERN)).alias("block", "text"),
    )
    with scratch(docs.sparkSession) as store:
        template_tokens = store(template_tokens)
        vocabulary = template_tokens.select("token").distinct()
        block_tokens = lookup_join(
            _tokens(blocks, "row_key", "block"), vocabulary, ["token"], row_id="row_key"
        )
        block_tokens = store(block_tokens.distinct())
        frequencies = store(
            block_tokens.groupBy("token").agg(F.count("*").alias("n_blocks"))
        )

        tokens_with_freq = template_tokens.join(frequencies, "token", "left").fillna(
            {"n_blocks": 0}
        )
        template_sets = _collect_tokens_by_rarity(
            tokens_with_freq, "label", "template"
        ).selectExpr(
            "md5(to_json(array(label, template))) AS template_id",
            "label",
            "tokens AS wanted",
            f"int((size(tokens) * {min_percent}L + 99) div 100) AS needed",
        )
        template_sets = store(template_sets)
        prefixes = template_sets.selectExpr(
            "template_id",
            "needed",
            "explode(slice(wanted, 1, size(wanted) - needed + 1)) AS token",
        )

        tokens_with_freq = lookup_join(
            block_tokens, frequencies, ["token"], row_id="row_key"
        )
        block_sets = store(
            _collect_tokens_by_rarity(tokens_with_freq, "row_key", "block")
        )
        probes = block_sets.selectExpr(
            "row_key",
            "block",
            "size(tokens) AS length",
            "posexplode(tokens) AS (position, token)",
        )
        candidates = (
            lookup_join(probes, prefixes, ["token"], row_id="row_key")
            .filter("length >= needed")
            .filter("length - position >= needed")
            .select("row_key", "block", "template_id")
            .distinct()
            .join(block_sets, ["row_key", "block"])
        )
        verified = (
            lookup_join(candidates, template_sets, ["template_id"], row_id="row_key")
            .withColumn("overlap", F.size(F.array_intersect("tokens", "wanted")))
            .filter("overlap >= needed")
        )
        containment_sql = "overlap / size(wanted) AS containment"
        return stored(verified.selectExpr("row_key", "block", "label", containment_sql))


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    min_percent: int = 80,
    phrases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Detect license notices in each document (``doc_id``, ``text``).

    ``templates`` has ``label`` and ``text`` columns and defaults to the standard notices. Returns
    ``doc_id``, ``n_words`` and ``matches``: a sorted array of ``block`` (zero-based), ``label`` and
    ``containment`` for every block containing at least ``min_percent`` percent of a template. If
    ``phrases`` (lowercase phrase to label) is given, a ``places`` column is added with the output of
    :func:`find_phrase_positions`.

    Returns one row per input row, including duplicates and rows with a null id. Null and empty texts
    never match, and texts are never truncated. Tied templates are all listed.
    Duplicate templates count once; those with a null label or fewer than three words never match.
    Other columns are ignored.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    templates = (
        build_template_table(docs.sparkSession) if templates is None else templates
    )
    sorted_matches = F.sort_array(
        F.collect_list(F.struct("block", "label", "containment"))
    )
    matches = (
        _matches(docs, templates, min_percent)
        .groupBy("row_key")
        .agg(sorted_matches.alias("matches"))
    )
    tokenized = docs.select(
        "doc_id", row_key(), tokenize_words(sanitize_text()).alias("words")
    )
    annotated = tokenized.withColumn("n_words", F.size("words").cast("bigint"))
    if phrases:
        annotated = annotated.withColumn(
            "places", find_phrase_positions(F.col("words"), phrases)
        )
    joined = annotated.drop("words").join(matches, "row_key", "left").drop("row_key")
    return joined.withColumn("matches", F.coalesce("matches", F.array()))
