"""Synthetic text generators for tests."""

import random
import re

SYLLABLES = {
    "north": ["sk", "ja", "ør", "ven", "hu", "lig", "tt", "by"],
    "south": ["la", "mi", "zio", "ne", "co", "ré", "ta", "pu"],
    "east": ["ка", "ро", "ни", "ст", "ва", "ле", "ду", "мы"],
}


def words(seed, count, language="south"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(count)
    ]


def prose(seed, count, language="south"):
    """Generate a text of ``count`` words with random sentence and line breaks."""
    rng = random.Random(seed)
    return "".join(
        word + rng.choice([" "] * 8 + [". ", ".\n"])
        for word in words(seed, count, language)
    )


def make_templated_texts(count):
    """Generate texts from 16 fixed phrases, each followed by one of 8 answers, so no text has a rare shingle."""
    rng = random.Random(0)
    phrases = [" ".join(words(f"phrase {i}", 14)) for i in range(16)]
    return [
        " ".join(f"{phrase} answer{rng.randrange(8)}" for phrase in phrases)
        for _ in range(count)
    ]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
