"""Synthetic training data to bootstrap secret detection on a corpus with no reviewed findings.

Randomly generated credentials and harmless lookalikes are inserted into excerpts of the corpus.
The candidates detected there are labelled according to what was inserted. None of the generated
values is a real secret.
"""

import random
import re
import uuid
from string import ascii_letters, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame

from eddyline.llm.character_network import AFTER, BEFORE
from eddyline.llm.secret_patterns import RULE_PATTERNS, find_matches
from eddyline.llm.training import bounded_sample, collect_sample

FINDINGS_SCHEMA = (
    "kind string, before string, candidate string, after string, is_secret boolean"
)
CONTEXT_TEXTS, CONTEXT_BYTES = 1000, 2**21

ALPHANUMERIC = ascii_letters + digits
HEX = digits + "abcdef"
# Published key formats: prefixes, alphabet, and the min and max length of the random part.
KEY_FORMATS = (
    (
        ("ghp_", "gho_", "npm_", "hf_", "sk-", "sk_live_", "xoxb-", ""),
        ALPHANUMERIC,
        24,
        48,
    ),
    (("AIza", "glpat-", "SG.", "eyJ", ""), ALPHANUMERIC + "-_", 20, 90),
    (("AKIA", "ASIA"), ascii_uppercase + "234567", 16, 16),
    (("",), ALPHANUMERIC + "+/", 32, 64),
)
SECRET_NAMES = (
    "password db_pass pwd passphrase secret client_secret secret_key token auth_token api_key "
    "apiKey private_key access_key credentials auth"
).split()
DIGEST_NAMES = (
    "commit sha1 sha256 md5 checksum etag id request_id revision digest".split()
)
NON_SECRET_NAMES = "author keywords primary_key sort_key key_type token_count tokenizer passage".split()
PLACEHOLDERS = (
    "<password> <your-token-here> ${API_KEY} $DB_PASSWORD {{secret}} ******** xxxxxxxxxxxx "
    "[SECRET] YOUR_API_KEY REDACTED os.environ[ process.env.TOKEN config.password getpass() "
    "required undefined"
).split()
ASSIGNMENT_TEMPLATES = (
    '{} = "{}"',
    "{}={}",
    "{}: {}",
    '"{}": "{}"',
    "{} = '{}'",
    "{} => '{}'",
    "{} := {}",
)
NON_SECRET_TEMPLATES = (
    "{a}.{n}@{b}{d}.example.{tld}",
    "{a}{n}.{b}{c}@{c}{d}.{tld}",
    "https://{a}{d}.{tld}/{b}/{n}/{c}",
    "/{a}/{b}{d}/{c}_{n}.txt",
    "{a}{B}{C}",
    "{B}{C}{d}{B}",
    "{a}_{b}{d}_{c}",
    "{a}{b}{c}{n}",
    "{a}{d}{b}{c}",
    "{a}-{d}.{n}.{d}-x86_64",
    "20{d}{d}-0{d}-1{d}T0{d}-{n}Z",
)
FALLBACK_WORDS = (
    "the value of each user account is read from this service file name".split()
)


def _random_string(
    rng: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def _random_assignment(rng: random.Random, names: list[str], value: str) -> str:
    name = rng.choice(names)
    return rng.choice(ASSIGNMENT_TEMPLATES).format(
        rng.choice((name, name, name.upper())), value
    )


def _random_hex_id(rng: random.Random) -> str:
    value = _random_string(rng, HEX, 16, 64)
    return rng.choice((value, value.upper(), str(uuid.UUID(int=rng.getrandbits(128)))))


def _generate_secret_line(rng: random.Random, words: list[str]) -> tuple[str, str]:
    """Generate a line containing a credential and return ``(line, credential)``."""
    prefixes, *suffix_spec = rng.choice(KEY_FORMATS)
    key = rng.choice(prefixes) + _random_string(rng, *suffix_spec)
    hex_id = _random_hex_id(rng)
    word_password = (
        rng.choice(words).title()
        + _random_string(rng, digits, 2, 4)
        + _random_string(rng, "!#$%", 0, 1)
    )
    password = rng.choice(
        (word_password, _random_string(rng, ALPHANUMERIC + "!#$%&*", 8, 20))
    )
    user, host = rng.choices(words, k=2)
    return rng.choice(
        (
            (rng.choice(("", "", "Authorization: Bearer ")) + key, key),
            (_random_assignment(rng, SECRET_NAMES, key), key),
            (_random_assignment(rng, SECRET_NAMES, hex_id), hex_id),
            (_random_assignment(rng, SECRET_NAMES, password), password),
            (
                f"{rng.choice(('postgres', 'https', 'amqp'))}://{user}:{password}@{host}",
                password,
            ),
        )
    )


def _generate_non_secret_line(rng: random.Random, words: list[str]) -> str:
    a, b, c = rng.choices(words, k=3)
    numbers = {"d": rng.randint(0, 9), "n": rng.randint(0, 10 ** rng.randint(1, 7))}
    tld = rng.choice(("com", "org", "net"))
    value = rng.choice(NON_SECRET_TEMPLATES).format(
        a=a, b=b, c=c, B=b.title(), C=c.title(), tld=tld, **numbers
    )
    return rng.choice(
        (
            value,
            value,
            value.upper(),
            _random_assignment(rng, DIGEST_NAMES, _random_hex_id(rng)),
            _random_assignment(
                rng, NON_SECRET_NAMES, rng.choice((value, a + b, a.title() + b))
            ),
            _random_assignment(rng, SECRET_NAMES, rng.choice(PLACEHOLDERS)),
            f"https://{a}:{rng.choice(PLACEHOLDERS)}@{b}",
        )
    )


def _generate_example(rng: random.Random, text: str) -> tuple[str, range, range]:
    """Return an excerpt of ``text`` with a line inserted, plus the line and secret spans."""
    insert_at = text.find(" ", rng.randint(0, len(text))) + 1
    before = text[max(insert_at - 100, 0) : insert_at]
    after = text[insert_at : insert_at + 100]
    words = re.findall("[a-z]{2,}", before + after) or FALLBACK_WORDS
    line, secret = (
        _generate_secret_line(rng, words)
        if rng.random() < 0.4
        else (_generate_non_secret_line(rng, words), "")
    )
    if rng.random() < 0.15:
        line = line.replace(" ", rng.choice("!#$%&*|~") * rng.randint(1, 3) + " ")
    before = rng.choice((before, before, before.upper(), f"{before}\n", ""))
    after = rng.choice((f" {after}", f" {after}", f"\n{after}", f". {after}", ""))
    start = len(before) + line.find(secret)
    line_span = range(len(before), len(before + line))
    secret_span = range(start, start + len(secret))
    return before + line + after, line_span, secret_span


def generate_synthetic_findings(docs: DataFrame, n_lines: int = 12_000) -> DataFrame:
    """Generate labelled findings for :func:`eddyline.llm.secret_scan.fit_secret_model`.

    The ``n_lines`` synthetic lines take their context from a sample of at most 1,000 texts and
    2 MiB. Rule matches in that sample are added as positive examples. If there are no texts, the
    lines are used without context.
    """
    sample = bounded_sample(
        docs.selectExpr("0 AS label", "text"), CONTEXT_TEXTS, CONTEXT_BYTES
    )
    _, texts = collect_sample(sample)
    rng = random.Random(0)
    contexts = texts.to_pylist() or [""]
    examples, line_spans, secret_spans = zip(
        *(_generate_example(rng, rng.choice(contexts)) for _ in range(n_lines))
    )

    labelled = [
        (
            text,
            match,
            match.start < secret_spans[row].stop
            and match.end > secret_spans[row].start,
        )
        for row, text, matches in find_matches(pa.array(examples))
        for match in matches
        if match.start in line_spans[row]
    ]
    for _, text, matches in find_matches(texts):
        labelled += [
            (text, match, True) for match in matches if match.kind in RULE_PATTERNS
        ]
    findings = [
        (
            kind,
            text[max(start - BEFORE, 0) : start],
            text[start:end],
            text[end : end + AFTER],
            is_secret,
        )
        for text, (kind, start, end, _), is_secret in labelled
    ]
    column_names = [column.split()[0] for column in FINDINGS_SCHEMA.split(",")]
    return docs.sparkSession.createDataFrame(
        pa.table(list(zip(*findings)), column_names), FINDINGS_SCHEMA
    )
