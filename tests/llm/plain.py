"""Pure Python reference implementations of the corpus operators, written for clarity over speed."""

from __future__ import annotations

import hashlib
import itertools
import re
from collections import Counter, defaultdict

# Synthetic texts that tend to break tokenizers.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "12345 !!! 678",
    "no break spaces\x1cand\x85controls\x00here",
    "ÉCOLE École İstanbul ẞ K 日本語のテキスト 😀😀😀 é",
    "line\r\nline\r\n\r\n\nline\n \n \nline",
    "again " * 40,
    "z" * 50_000,
    " ".join(f"w{n % 7001}" for n in range(30_000)),
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def runs(tokens, width):
    return [tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)]


def ngrams_or_whole(tokens, width):
    return runs(tokens, min(width, len(tokens))) if tokens else []


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def base_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(runs(tokens, 8))
    repeat_starts = [
        i for i, ngram in enumerate(runs(tokens, 8)) if ngram_counts[ngram] > 1
    ]
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {start + offset for start in repeat_starts for offset in range(8)}
        ),
    }


def is_similar(left, right, threshold):
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= round(100 * threshold) * (
        len(left) + len(right) - overlap
    )


def jaccard_groups(texts, threshold=0.8, width=5):
    """Map each id to its distinct shingle count and the lowest id in its connected component."""
    shingles = {
        doc_id: set(ngrams_or_whole(words(ascii_lower(text)), width))
        for doc_id, text in texts.items()
    }
    labels = {doc_id: doc_id for doc_id in shingles}
    for left, right in itertools.combinations(shingles, 2):
        if labels[left] != labels[right] and is_similar(
            shingles[left], shingles[right], threshold
        ):
            min_id, max_id = sorted((labels[left], labels[right]))
            labels = {
                doc_id: min_id if label == max_id else label
                for doc_id, label in labels.items()
            }
    return {doc_id: (len(shingles[doc_id]), labels[doc_id]) for doc_id in shingles}


def compute_contamination(texts, benchmark_items, width=13):
    """Map each id to (word count, matched word count, matched item ids, contamination flag)."""
    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        for item_ngram in ngrams_or_whole(terms(text), width):
            ngram_index[item_ngram].add(item_id)
    lengths = {len(item_ngram) for item_ngram in ngram_index}
    result = {}
    for doc_id, text in texts.items():
        tokens, hits, matched_items = terms(text), set(), set()
        for length in lengths:
            for start, ngram in enumerate(runs(tokens, length)):
                if ngram in ngram_index:
                    hits.update(range(start, start + length))
                    matched_items |= ngram_index[ngram]
        item_ids = sorted(str(item) for item in matched_items - {None})
        result[doc_id] = (
            len(tokens),
            len(hits),
            item_ids,
            bool(hits) and 20 * len(hits) >= len(tokens),
        )
    return result


def leaf(row, columns=("doc_id", "source", "lang", "n_chars", "text")):
    values = (row[name] for name in columns)
    return sha256(
        "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def merkle_tree(nodes, arity):
    """Return the root hash and each leaf's proof path of (left, right) siblings per level."""
    paths, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for leaf_index, path in enumerate(paths):
            index = leaf_index // span
            start = index - index % arity
            path.append(
                ("".join(nodes[start:index]), "".join(nodes[index + 1 : start + arity]))
            )
        nodes = [
            sha256("".join(nodes[i : i + arity])) for i in range(0, len(nodes), arity)
        ]
        span *= arity
    return nodes[0], paths


def merkle_proofs(rows, arity=8, digest=leaf):
    """Return (id, leaf hash, subtree root, root, proof path) for each row."""
    partitions = defaultdict(list)
    for row in rows:
        lang_key = (row["lang"] is not None, (row["lang"] or "").encode())
        partitions[lang_key].append(
            (row["doc_id"] is not None, row["doc_id"], digest(row))
        )
    partitions = [sorted(partitions[lang_key]) for lang_key in sorted(partitions)]
    subtrees = [
        merkle_tree([entry[2] for entry in partition], arity)
        for partition in partitions
    ]
    root, upper_paths = merkle_tree([subroot for subroot, _ in subtrees], arity)
    return [
        (*entry[1:], subroot, root, path + upper_path)
        for partition, (subroot, paths), upper_path in zip(
            partitions, subtrees, upper_paths
        )
        for entry, path in zip(partition, paths)
    ]


def find_edit_neighbours(counts):
    """Map each word to the words in ``counts`` at Levenshtein distance 1."""
    alphabet = {"", *"".join(counts)}

    def generate_edits(word):
        splits = [
            (word[:i], word[i + n_deleted :])
            for i in range(len(word) + 1)
            for n_deleted in (0, 1)
        ]
        return {
            prefix + letter + suffix for prefix, suffix in splits for letter in alphabet
        }

    return {word: (counts.keys() & generate_edits(word)) - {word} for word in counts}


def spelling_groups(counts, dominance=5):
    """Return (word, correction, root, count, neighbour count, correction's count) for each word."""
    neighbours = find_edit_neighbours(counts)
    corrections = {}
    for word, candidates in neighbours.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        if candidates and counts[best] >= dominance * counts[word]:
            corrections[word] = best

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in sorted(counts.items())
    ]


def masked_tokens(line):
    masked = [
        "<*>" if re.search("[0-9@]|://", token) else token for token in words(line)
    ]
    return words(line) if set(masked) == {"<*>"} else masked


def boilerplate_lines(docs, depth=2, similarity=0.6, min_docs=5):
    """Return the line indices to drop from each document, using a sequentially built template tree."""
    leaves = defaultdict(list)
    for doc_index, lines in enumerate(docs):
        for line_index, tokens in enumerate(map(masked_tokens, lines)):
            clusters = leaves[len(tokens), *tokens[:depth]]
            for template, members in clusters:
                matches = [a == b for a, b in zip(tokens, template) if a != "<*>"]
                if sum(matches) >= similarity * len(matches):
                    template[:] = [
                        a if a == b else "<*>" for a, b in zip(tokens, template)
                    ]
                    members.append((doc_index, line_index))
                    break
            else:
                clusters.append((tokens, [(doc_index, line_index)]))
    dropped_lines = [[] for _ in docs]
    for _, members in itertools.chain(*leaves.values()):
        for doc_index, line_index in members:
            if len(dict(members)) >= min_docs and doc_index != members[0][0]:
                dropped_lines[doc_index].append(line_index)
    return list(map(sorted, dropped_lines))
