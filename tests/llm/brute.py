"""Brute-force reference implementations of the corpus operators. Rows are (id, text) pairs."""

import math
import re
import string
from collections import Counter
from itertools import combinations, permutations, product

import numpy as np

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def words(text, lower=False):
    text = text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text.translate(_LOWER) if lower else text)


def alphanumeric_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def ngrams(tokens, width):
    return [tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)]


def ngrams_or_whole(tokens, width):
    return ngrams(tokens, min(width, len(tokens))) if tokens else []


def min_component_ids(ids, edges):
    """Return the smallest non-null id in each row's connected component."""
    components = [{i} for i in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a].update(components[b])
            for member in components[b]:
                components[member] = components[a]
    return [
        min((ids[i] for i in nodes if ids[i] is not None), default=None)
        for nodes in components
    ]


def find_similar_documents(rows, width=5, threshold_pct=80, with_links=False):
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [
        set(ngrams_or_whole(words(text, lower=True), width)) for _, text in rows
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if not a.isdisjoint(b) and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    degrees = Counter(node for edge in edges for node in edge)
    extra_cols = [[degrees[i] for i in range(len(rows))]] if with_links else []
    return list(
        zip(ids, map(len, shingle_sets), min_component_ids(ids, edges), *extra_cols)
    )


def near_duplicate_vectors(rows, threshold=0.93):
    """Cluster same-label vectors by cosine similarity. Rows are (id, vector, label)."""

    def normalize(vector, label):
        vector = np.array(
            [np.nan if x is None else x for x in vector or []], np.float32
        )
        is_valid = label is not None and np.isfinite(vector).all() and vector.any()
        return vector / np.linalg.norm(vector.astype(float)) if is_valid else None

    ids = [row[0] for row in rows]
    unit_vectors = [normalize(*row[1:]) for row in rows]
    valid_indices = [i for i, vector in enumerate(unit_vectors) if vector is not None]
    edges = [
        (i, j)
        for i, j in combinations(valid_indices, 2)
        if (rows[i][2], len(unit_vectors[i])) == (rows[j][2], len(unit_vectors[j]))
        and unit_vectors[i] @ unit_vectors[j] >= threshold
    ]
    degrees = Counter(node for edge in edges for node in edge)
    cluster_ids = min_component_ids(ids, edges)
    return [
        (ids[i], degrees[i], cluster_ids[i], ids[i] == cluster_ids[i])
        for i in range(len(rows))
    ]


def repeated_passages(rows, width=20):
    def locate_ngrams(doc_id, text):
        rank = math.inf if doc_id is None else doc_id
        return [
            (ngram, (rank, start))
            for start, ngram in enumerate(ngrams(words(text), width))
        ]

    first_seen, result = {}, []
    for row in rows:
        for ngram, pos in locate_ngrams(*row):
            first_seen[ngram] = min(first_seen.get(ngram, pos), pos)
    for doc_id, text in rows:
        starts = [
            pos[1]
            for ngram, pos in locate_ngrams(doc_id, text)
            if first_seen[ngram] < pos
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(width)
        }
        remaining_words = [
            word for i, word in enumerate(words(text)) if i not in removed_indices
        ]
        result.append(
            (doc_id, len(words(text)), len(removed_indices), " ".join(remaining_words))
        )
    return result


def contamination(rows, benchmark_items, width=10):
    items_by_ngram, result = {}, []
    for item_id, text in benchmark_items:
        for ngram in ngrams_or_whole(alphanumeric_words(text), width):
            items_by_ngram.setdefault(ngram, set()).add(item_id)
    lengths = set(map(len, items_by_ngram))
    for doc_id, text in rows:
        tokens = alphanumeric_words(text)
        hit_indices = set()
        item_ids = set()
        for length in lengths:
            for start, ngram in enumerate(ngrams(tokens, length)):
                if ngram in items_by_ngram:
                    hit_indices.update(range(start, start + length))
                    item_ids.update(items_by_ngram[ngram])
        result.append(
            (doc_id, len(tokens), len(hit_indices), sorted(map(str, item_ids - {None})))
        )
    return result


def compute_unigram_scores(rows, is_held_out):
    """Return (id, held out, token count, known token count, training token count, score) rows."""
    tokenized = [[*words(text, lower=True), None] for _, text in rows]
    counts = Counter(
        t
        for (i, _), tokens in zip(rows, tokenized)
        if not is_held_out(i)
        for t in tokens
    )
    total = counts.total()
    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for (doc_id, _), tokens in zip(rows, tokenized)
    ]


def find_pii_spans(text):
    def is_valid(pii_type, value):
        digits = [int(char) for char in value[::-1] if char in string.digits]
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)
        )
        if pii_type == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if pii_type == "card":
            return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return pii_type == "email" or 8 <= len(digits) <= 15

    return [
        (pii_type, *match.span())
        for pii_type, pattern in _PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(pii_type, match[0])
    ]


def tokenize_letters(text):
    return re.findall("[a-z\xc0-\xff]+", (text or "").translate(_LOWER))


def is_one_edit_apart(a, b):
    shorter, longer = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def spelling_variants(counts, min_ratio=5):
    """Return (word, correction, root, count, neighbor count, count of the correction) rows."""
    neighbors = {a: [b for b in counts if is_one_edit_apart(a, b)] for a in counts}
    corrections, result = {}, []
    for word, candidates in neighbors.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        corrections[word] = (
            best if best and counts[best] >= min_ratio * counts[word] else None
        )
    for word, correction in corrections.items():
        root = word
        while corrections[root]:
            root = corrections[root]
        result.append(
            (
                word,
                correction,
                root,
                counts[word],
                len(neighbors[word]),
                counts.get(correction),
            )
        )
    return result


def filter_interactions(rows, labels):
    """Run the five cleaning filters in every order. Rows are (id, text, source)."""

    def rank(doc_id):
        return math.inf if doc_id is None else doc_id

    def get_failed_filters(doc_id, text):
        tokens = words(text)
        conditions = {
            "A": len(tokens) < 50,
            "B": 100 * len(set(tokens)) < 65 * len(tokens),
            "C": 100 * sum("A" <= char <= "Z" for char in text) > 5 * len(text),
            "D": any(char in text for char in "#$%&*|"),
            "E": any((t or "") == text and rank(i) < rank(doc_id) for i, t, _ in rows),
        }
        return {filter_id for filter_id, fails in conditions.items() if fails}

    good_ids, toxic_ids = (
        {row[0] for row in labels if row[i] == 1} - {None} for i in (1, 2)
    )
    evaluated = [
        (source or "", doc_id, get_failed_filters(doc_id, text or ""))
        for doc_id, text, source in rows
    ]
    result, removed_totals = [], Counter()
    for source, order in product({row[0] for row in evaluated}, permutations("ABCDE")):
        remaining = source_docs = [row[1:] for row in evaluated if row[0] == source]
        for step, filter_id in enumerate(order, start=1):
            removed = [doc_id for doc_id, failed in remaining if filter_id in failed]
            remaining = [
                (doc_id, failed)
                for doc_id, failed in remaining
                if filter_id not in failed
            ]
            num_redundant = sum(filter_id in failed for _, failed in source_docs) - len(
                removed
            )
            num_unique = sum(failed == {filter_id} for _, failed in source_docs)
            removed_by_label = [
                sum(doc_id in ids for doc_id in removed)
                for ids in (good_ids, toxic_ids)
            ]
            removed_totals[source, filter_id] += len(removed)
            metrics = (
                len(remaining),
                len(removed),
                num_redundant,
                num_unique,
                *removed_by_label,
            )
            result.append((source, "".join(order), step, *metrics))
    return [(*row, removed_totals[row[0], row[1][row[2] - 1]]) for row in result]


def sum_of_squares_offsets(lengths, capacity):
    """Return each item's offset under sum-of-squares bin packing, trying every open bin."""
    levels, offsets = [], []

    def levels_after_insert(level, length):
        level_counts = Counter(levels) - Counter([level]) + Counter([level + length])
        return [fill for fill in level_counts.elements() if fill < capacity]

    for length in lengths:
        costs = {
            level: sum(
                count**2
                for count in Counter(levels_after_insert(level, length)).values()
            )
            for level in {0, *levels}
            if level + length <= capacity
        }
        offsets.append(min(costs, key=lambda level: (costs[level], -level)))
        levels = levels_after_insert(offsets[-1], length)
    return offsets


def recurrent_log_likelihood(model, symbols):
    """Compute a document's log-likelihood with the GRU equations, one symbol at a time."""

    def log_softmax(logits, target):
        return logits[target] - np.logaddexp.reduce(logits)

    class_size = model.layout.side
    state = np.zeros(model.hidden)
    previous = 0
    total = 0.0
    for symbol in symbols:
        input_proj = (model.from_input @ model.embeddings[previous]).reshape(3, -1)
        state_proj = (model.from_state @ state).reshape(3, -1)
        reset, update = 1 / (1 + np.exp(-2 * (input_proj[:2] + state_proj[:2])))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * state_proj[2]
        )
        features, previous = np.append(state, 1), symbol
        if symbol < class_size**2:
            total += log_softmax(model.to_class @ features, symbol // class_size)
            total += log_softmax(
                model.to_word[symbol // class_size] @ features, symbol % class_size
            )
        else:
            total += log_softmax(
                model.to_class @ features, class_size + symbol - class_size**2
            )
    return total


def posterior_of_good(votes, prior, accuracies):
    """Apply Bayes' rule to independent votes of 1 (good), -1 (bad) or 0 (abstain)."""
    p_good, p_bad = prior, 1 - prior
    for vote, accuracy_on_bad, accuracy_on_good in zip(votes, *accuracies):
        p_good *= {1: accuracy_on_good, -1: 1 - accuracy_on_good, 0: 1}[vote]
        p_bad *= {1: 1 - accuracy_on_bad, -1: accuracy_on_bad, 0: 1}[vote]
    return p_good / (p_good + p_bad)


def compute_mix_targets(sizes, weight_cycle=(5, 2, 1), budget=1.5, max_epochs=2):
    """Allocate the word budget by weight, redistributing the excess from capped sources."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: weight_cycle[i % len(weight_cycle)] for i, source in enumerate(sources)
    }
    targets = {}
    while True:
        remaining = budget * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining * w / sum(weights.values())
            for source, w in weights.items()
        }
        capped = [
            source
            for source, share in shares.items()
            if share > max_epochs * sizes[source]
        ]
        if not capped:
            return targets | shares
        for source in capped:
            targets[source] = max_epochs * sizes[source]
            del weights[source]


def pareto_sample_counts(sizes, randoms, target):
    """Count the copies of one source's documents: full epochs, plus one more by Pareto rank."""
    total = sum(sizes.values())
    full_epochs, fraction = divmod(target / total, 1)
    weights = {doc: size / (size + 256) for doc, size in sizes.items()}
    mean_weight = sum(size * weights[doc] for doc, size in sizes.items()) / total

    def pareto_rank(doc):
        inclusion = fraction + fraction * (1 - fraction) * (weights[doc] - mean_weight)
        return (
            inclusion
            and randoms[doc] / (1 - randoms[doc]) * (1 - inclusion) / inclusion
        )

    copies, remaining = {}, fraction * total
    for doc in sorted(sizes, key=pareto_rank):
        copies[doc] = int(full_epochs) + (sizes[doc] / 2 < remaining)
        remaining -= sizes[doc]
    return copies


def bootstrap_entities(mentions, min_confidence=0.7, min_support=3):
    """Return the confidence and kind of each value labeled by a seed or a trusted pattern."""
    entities, values_by_pattern, prev_count = (
        {m.value: (1.0, m.kind) for m in mentions if m.kind},
        {},
        0,
    )
    for mention in mentions:
        for pattern in mention.patterns:
            values_by_pattern.setdefault(pattern, set()).add(mention.value)
    while len(entities) > prev_count:
        prev_count, previous = len(entities), dict(entities)
        for values in values_by_pattern.values():
            by_kind = {}
            for confidence, kind in (
                previous[value] for value in values if value in previous
            ):
                by_kind.setdefault(kind, []).append(confidence)
            candidates = [
                (sum(scores), kind, len(scores)) for kind, scores in by_kind.items()
            ]
            total_confidence, kind, support = max(candidates, default=(0, None, 0))
            label = (total_confidence / (len(values) + 1), kind)
            if label[0] >= min_confidence and support >= min_support:
                entities |= {
                    value: max(entities.get(value, label), label) for value in values
                }
    return entities
