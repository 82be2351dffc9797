"""Reference implementations of the quality classifier's metrics and features for one text."""

import math
import re
from itertools import pairwise

from tests.llm.brute import ngrams, words

_LETTER = rb"[A-Za-z\x80-\xff]"
_SYMBOL = rb"[!#$%&*+/<=>@\[\\\]^_`{|}~]"
_CAPITAL = rb"[A-Z]"


def count(pattern, data):
    return len(re.findall(pattern, data))


def pieces(text):
    """Yield (token, is_code) pairs, splitting words over 48 bytes into 12-byte chunks."""
    for word in map(str.encode, words(text)):
        if len(word) <= 48:
            yield word, False
            continue
        for start, end in pairwise([*range(0, len(word) - 11, 12), len(word)]):
            prefix = word[start : start + 12]
            looks_like_code = (
                count(_SYMBOL + rb"|[0-9]", prefix) > 0 or count(_CAPITAL, prefix) > 2
            )
            yield word[start:end], looks_like_code and prefix.isascii()


def recurrence_distances(items):
    """Yield the distance to each item's previous occurrence, or zero if there is none."""
    last_seen = {}
    for i, item in enumerate(items):
        yield i - last_seen.get(item, i)
        last_seen[item] = i


def word_and_trigram_distances(tokens):
    """Return the recurrence distances of each word and of the trigram ending at it."""
    return list(recurrence_distances(tokens)), list(
        recurrence_distances(ngrams([None, None, *tokens], 3))
    )


def measures(text):
    """Compute the metrics that the labeling functions use. The text must contain a word."""
    tokens, code_flags = zip(*pieces(text))
    word_gaps, trigram_gaps = word_and_trigram_distances(tokens)
    token_bytes = b"".join(tokens)
    num_letters = count(_LETTER, token_bytes)
    lines = [line for line in text.encode().split(b"\n") if line.strip()]
    has_letter_end = [count(_LETTER, word[:1] + word[-1:]) > 0 for word in tokens]

    def discounted_ratio(num_matches, total=len(tokens)):
        return max(num_matches - 1, 0) / max(total, 1)

    return {
        "symbols": discounted_ratio(count(_SYMBOL, token_bytes), len(token_bytes)),
        "non_letters": discounted_ratio(
            len(token_bytes) - num_letters, len(token_bytes)
        ),
        "capitals": discounted_ratio(count(_CAPITAL, token_bytes), num_letters),
        "symbol_endings": discounted_ratio(
            sum(count(_SYMBOL, word[-1:]) for word in tokens)
        ),
        "non_words": discounted_ratio(
            sum(code or not end for code, end in zip(code_flags, has_letter_end))
        ),
        "code": discounted_ratio(sum(code_flags)),
        "repeated_words": 1
        - math.log(len(set(tokens)) + 2) / math.log(len(tokens) + 2),
        "stutters": discounted_ratio(word_gaps.count(1)),
        "echoes": discounted_ratio(sum(0 < gap <= 3 for gap in word_gaps)),
        "repeated_trigrams": discounted_ratio(sum(gap > 0 for gap in trigram_gaps)),
        "repeated_lines": 1 - len(set(lines)) / len(lines),
    }


def votes(text, labelers):
    """Return each labeling function's vote: 1 (good), -1 (bad) or 0 (abstain)."""
    metrics = measures(text)
    return [
        (metrics[name] <= good) - (metrics[name] >= bad) for name, good, bad in labelers
    ]


def shape(word):
    """Return the character classes of a word's first byte and last two bytes."""
    chars = word[:1] + word[-2:].rjust(2, word[:1])
    for pattern, char_class in [
        (rb"[a-z\x80-\xff]", b"a"),
        (_CAPITAL, b"A"),
        (rb"[0-9]", b"0"),
    ]:
        chars = re.sub(pattern, char_class, chars)
    return re.sub(rb"(?!!)" + _SYMBOL, b"#", chars)


def extract_word_features(text):
    """Yield each word's code flag, bytes, shape, and capped word and trigram distances."""
    tokens, code_flags = zip(*pieces(text))
    for is_code, word, word_gap, trigram_gap in zip(
        code_flags, tokens, *word_and_trigram_distances(tokens)
    ):
        yield is_code, word, shape(word), min(word_gap, 2), min(trigram_gap, 1)
