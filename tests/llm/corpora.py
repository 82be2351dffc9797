"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random

from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "row key block digest size count copies number node root kind parts stratum rank before "
    "n_hit spans n_tokens quality_score held_out text_hash origin width cell a.b"
).split()

# Two words that collide under a naive hash that adds up their bytes and lengths.
HASH_COLLISION_PAIR = ("q\u5dec\ud7f4", "\\im-4&}b")


def generate_text(seed, num_words):
    """Generate sentences of synthetic words, a few of which occur frequently."""
    rng, sentences = random.Random(seed), []
    syllables = "ba ce di fo gu ha je ki lo mu na pé qui ro sü ta ve wi".split()
    while num_words > 0:
        count = min(num_words, rng.randint(4, 14))
        words = [
            "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)
        ]
        sentences.append(" ".join(words).capitalize() + rng.choice([". ", ". ", ".\n"]))
        num_words -= count
    return "".join(sentences).strip()


def replace_words(text, seed, num_edits):
    """Replace ``num_edits`` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(40)}"
    return " ".join(words)


def make_edge_case_rows():
    """Build typical documents plus nulls, empty and very long texts, and duplicate rows and ids."""
    passage = generate_text("passage", 60)
    texts = [
        *(generate_text(seed, 30 + 7 * seed) for seed in range(24)),
        *(
            f"{generate_text(seed, 40)} {passage} {generate_text(-seed, 9)}"
            for seed in range(30, 34)
        ),
        *(replace_words(generate_text(20, 170), seed, 1) for seed in range(3)),
        *(
            None,
            None,
            "",
            " \t\r\n",
            "one",
            "ONE",
            "two words",
            "É é   \x00 \x1c 😀 字",
        ),
        *(
            generate_text(3, 51),
            generate_text(3, 51).upper(),
            "again " * 90,
            "x" * 3000,
        ),
        "<|endoftext|> <s> ▁ it's",
        "write to a.b@mail.example or call +1 (555) 010-0199 from 192.0.2.7",
        generate_text("long", 30_000),
    ]
    rows = [
        (i, text, ["web", "books", "é", None][i % 4]) for i, text in enumerate(texts)
    ]
    null_id_rows = [
        (None, generate_text(4, 58), "web"),
        (None, None, None),
        (None, generate_text("null", 40), "web"),
    ]
    edge_id_rows = [
        (7, generate_text("other", 25), "books"),
        (-5, passage, "web"),
        (2**62, passage, "web"),
    ]
    collision_rows = [
        (900 + i, f"{word} " * 20, "web") for i, word in enumerate(HASH_COLLISION_PAIR)
    ]
    return [*rows, rows[5], rows[5], *null_id_rows, *edge_id_rows, *collision_rows]


def id_text_pairs(rows):
    return [row[:2] for row in rows]


def table(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Build a DataFrame of up to three partitions, with extra columns to test name collisions."""
    extra_cols = [lit(name).alias(name) for name in CLASHING_NAMES]
    return spark.createDataFrame(rows, schema).coalesce(3).select("*", *extra_cols)


def make_document_rows(texts):
    return [(doc_id, text, "web") for doc_id, text in enumerate(texts)]


def to_sorted_tuples(rows):
    """Convert rows to plain tuples in a null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)
