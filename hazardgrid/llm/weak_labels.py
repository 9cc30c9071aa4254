"""Generate weakly labelled PII spans for an unannotated corpus.

Synthetic PII in many formats is injected into passages of the corpus, together with hard negatives
such as dates, prices and version numbers. A tagger trained on these examples learns to treat the
corpus's own prose as non-PII, and detects formats that no strict pattern covers.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardgrid.llm.batches import map_texts, to_object_array
from hazardgrid.llm.span_patterns import Span

# Templates for synthetic values: # is a digit, {n} a number up to 255, {w} a word, {d} a domain,
# {h} a hexadecimal string, {k} an alphanumeric string, and {K} an uppercase alphanumeric string.
# {B} is the body of a cloud access key ID: 16 base-32 characters, which may contain no digits.
_PII_TEMPLATES = {
    "email": (
        "{w}@{d}",
        "{w}.{w}@{d}",
        "{w}{n}@{d}",
        "{w}.{n}@{d}",
        "{w}_{w}@{d}",
        "{w}+{w}@{d}",
        "{w}[at]{d}",
        "{w}(at){d}",
    ),
    "ip": ("{n}.{n}.{n}.{n}",),
    "card": (
        "################",
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+# ### ### ####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
    ),
    "secret": ("{h}", "{h}", "{k}", "{K}", "{w}_{k}", "AKIA{B}", "ASIA{B}"),
}
_HARD_NEGATIVE_TEMPLATES = (
    "{n}",
    "####",
    "#####",
    "#.",
    "#.#",
    "#.#.",
    "v#.{n}.#",
    "####-##-##",
    "##/##/####",
    "##.##.####",
    "##:##",
    "####-####",
    "(####)",
    "${n}.##",
    "#,###,###",
    "{n}%",
    "{n} {n} {n}",
    "{w}{n}",
    "{w}-{w}",
    "{w}_{w}",
    "{w}{w}{w}{w}{w}",
    "@{w}",
    "{d}",
    "https://{d}/{w}",
    '{w} = "{w}"',
)
_CONTEXT_TEMPLATES = (
    "{}",
    "{}",
    "{}",
    "{}",
    "{},",
    "{}.",
    "({})",
    "<{}>",
    '"{}"',
    "{}\n",
    "\n{}",
)
_SECRET_CONTEXT_TEMPLATES = ('{w} = "{}"', '{w} = "{}"', "{w}={}", "{w}: {}", "{}")
_DOMAIN_SUFFIXES = ("com", "org", "net", "edu", "io", "de", "fr", "co.uk")

# Corpus words that might be real PII are excluded from the generated text.
_POSSIBLE_PII_PATTERN = re.compile(r"[\d@]")

_INJECTIONS_PER_TEXT = 24
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def generate_synthetic_examples(
    documents: DataFrame, *, text: str = "text", limit: int = 500
) -> DataFrame:
    """Generate ``text`` and labelled ``spans`` for a hash-based sample of up to ``limit`` documents.

    The sample always includes an empty text, so that any input table yields training data.
    """
    texts = documents.select(F.col(text).alias("text"))
    sampled_texts = (
        texts.filter(F.pmod(F.xxhash64("text"), max(texts.count(), 1)) < 2 * limit)
        .union(documents.sparkSession.sql("SELECT '' AS text"))
        .distinct()
        .orderBy(F.col("text") != "", F.xxhash64("text"))
        .limit(limit)
    )

    def inject_batch(batch: pa.Array) -> pa.Array:
        arrow_type = pa.struct({"text": pa.string(), "spans": _SPANS_ARROW_TYPE})
        return pa.array(
            [inject_synthetic_pii(content) for content in to_object_array(batch)],
            arrow_type,
        )

    output_schema = (
        "text string, spans array<struct<kind string, start long, end long>>"
    )
    return sampled_texts.select(
        map_texts(lambda: inject_batch, "text", output_schema).alias("it")
    ).select("it.*")


def inject_synthetic_pii(source_text: str) -> tuple[str, list[Span]]:
    """Interleave source excerpts with synthetic values, and return the text and its PII spans.

    The result is deterministic for a given ``source_text``. If it has no usable words, random words
    are used instead and many more values are injected.
    """
    rng = random.Random(source_text)
    words = [word for word in source_text.split(" ") if 0 < len(word) < 100]
    words = [word for word in words if not _POSSIBLE_PII_PATTERN.search(word)]
    text, spans = "", []
    for _ in range(_INJECTIONS_PER_TEXT if words else 50 * _INJECTIONS_PER_TEXT):
        start, length = rng.randrange(len(words) or 1), rng.randrange(12)
        excerpt = words[start : start + length] or [
            _sample_word([], rng) for _ in range(length)
        ]
        text += "".join(f"{word} " for word in excerpt)
        if rng.random() < 0.1:
            text += "\n" * rng.randrange(1, 30)

        pii_type = rng.choice([*_PII_TEMPLATES, None, None, None])
        value = _fill_template(
            rng.choice(_PII_TEMPLATES.get(pii_type, _HARD_NEGATIVE_TEMPLATES)),
            words,
            rng,
        )
        context_template = rng.choice(
            _SECRET_CONTEXT_TEMPLATES if pii_type == "secret" else _CONTEXT_TEMPLATES
        )
        prefix, suffix = (
            _fill_template(part, words, rng) for part in context_template.split("{}")
        )
        if rng.random() < 0.1:
            value = value.upper()
        if rng.random() < 0.15:
            suffix += rng.choice(string.punctuation + "—…\n") * rng.randint(1, 3)
        if pii_type:
            spans.append(Span(pii_type, len(text + prefix), len(text + prefix + value)))
        text += f"{prefix}{value}{suffix} "
    return text, spans


def _fill_template(template: str, words: list[str], rng: random.Random) -> str:
    def expand_placeholder(placeholder: re.Match) -> str:
        match placeholder[0]:
            case "#":
                return rng.choice(string.digits)
            case "{n}":
                return str(rng.randrange(rng.choice([10, 100, 256, 256])))
            case "{w}":
                return _sample_word(words, rng)
            case "{d}":
                host_template = rng.choice(
                    ["{w}", "{w}", "{w}.{w}", "{w}#.{w}", "{w}-{w}"]
                )
                return f"{_fill_template(host_template, words, rng)}.{rng.choice(_DOMAIN_SUFFIXES)}"
            case "{h}":
                return rng.randbytes(rng.randint(8, 22)).hex()
            case "{B}":
                digits = rng.choice(["234567", ""])
                return "".join(rng.choices(string.ascii_uppercase + digits, k=16))
        alphabet = string.ascii_letters + 2 * string.digits
        key = "".join(rng.choices(alphabet, k=rng.randint(18, 36)))
        return key.upper() if placeholder[0] == "{K}" else key

    return re.sub(r"#|\{\w\}", expand_placeholder, template)


def _sample_word(words: list[str], rng: random.Random) -> str:
    """Return a word from ``words`` or a string of random letters, with about equal probability."""
    word = "".join(filter(str.isalpha, rng.choice(words or [""]))).lower()
    if 0 < len(word) <= 16 and rng.random() < 0.5:
        return word
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
