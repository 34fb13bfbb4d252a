"""Pure-Python reference implementation of spelling variant detection, without blocking or letter-count filtering."""

import re
import string
from collections import defaultdict

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def runs_of(text):
    return re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate(ASCII_LOWERCASE_TABLE))


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def find_neighbours_brute_force(words):
    return {
        word: {other for other in words if edit_distance(word, other) == 1}
        for word in words
    }


def find_neighbours_by_deletion(words):
    """Find each word's neighbours at edit distance 1, indexing single-character deletions to scale to large vocabularies."""
    neighbours = {word: set() for word in words}
    deletion_index = defaultdict(set)
    for word in words:
        for position in range(len(word)):
            deletion = word[:position] + word[position + 1 :]
            deletion_index[position, deletion].add(word)
            if deletion in neighbours:
                neighbours[word].add(deletion)
                neighbours[deletion].add(word)
    for bucket in deletion_index.values():
        for word in bucket:
            neighbours[word] |= bucket - {word}
    return neighbours


def build_variant_rows(counts, neighbours):
    corrections = {}
    for word, candidates in neighbours.items():
        most_frequent = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        corrections[word] = (
            most_frequent
            if most_frequent and counts[most_frequent] >= 2 * counts[word]
            else None
        )

    def find_root(word):
        return find_root(corrections[word]) if corrections[word] else word

    return [
        (
            word,
            correction,
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(correction),
        )
        for word, correction in corrections.items()
    ]
