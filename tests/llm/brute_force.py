"""Brute-force reference implementations of the corpus reports in plain Python, favouring simplicity over speed.

Each report function takes ``(doc_id, text)`` pairs and returns one tuple per pair, in the report's column order.
"""

import hashlib
import os
import re
from collections import Counter
from itertools import combinations, groupby

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def sha256_hex(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def sliding_windows(items, width):
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def covered_positions(starts, width):
    return {start + offset for start in starts for offset in range(width)}


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def is_valid(pii_type, value):
    digits = [int(character) for character in value if character.isdigit()]
    if pii_type == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if pii_type == "card":
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return pii_type == "email" or 8 <= len(digits) <= 15


def personal_data(docs):
    for doc_id, text in docs:
        patterns = {
            pii_type: pattern
            for pii_type, pattern in PII_PATTERNS.items()
            if pii_type != "email" or "@" in (text or "")
        }
        matches = [
            (k, m)
            for k, pattern in patterns.items()
            for m in re.finditer(pattern, text or "")
            if is_valid(k, m[0])
        ]
        counts = Counter(pii_type for pii_type, _ in matches)
        yield doc_id, *[counts[pii_type] for pii_type in PII_PATTERNS], sha256_hex(
            ",".join(f"{k}:{m.start()}:{m.end()}" for k, m in matches)
        )


def repeated_passages(docs, width=20):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(docs), key=lambda doc: (doc[0] is None, doc[0] or 0)
    ):
        words, duplicate_starts = tuple(split_words(text)), []
        for start, window in enumerate(sliding_windows(words, width)):
            duplicate_starts += [start] * (window in seen)
            seen.add(window)
        removed_positions = covered_positions(duplicate_starts, width)
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results[doc_id, text] = (
            doc_id,
            len(words),
            len(removed_positions),
            sha256_hex(deduplicated_text),
        )
    return [results[doc] for doc in docs]


def repetition(docs):
    for doc_id, text in docs:
        words = tuple(split_words(text))
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        trigram_counts = Counter(sliding_windows(words, 3))
        n_repeated = len(
            covered_positions(
                [
                    i
                    for i, window in enumerate(sliding_windows(words, 3))
                    if trigram_counts[window] > 1
                ],
                3,
            )
        )
        n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
        failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
        yield doc_id, len(words), sum(map(len, words)), n_symbols, len(lines) - len(
            set(lines)
        ), n_repeated, failed


def token_counts(docs):
    tokenizer = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    for doc_id, text in docs:
        n_tokens = len(tokenizer.encode(text or ""))
        yield doc_id, len((text or "").encode()), n_tokens, n_tokens > 4096


def repeated_bytes(docs, length=200):
    encoded_texts = [(text or "").encode() for _, text in docs]
    window_counts = Counter(
        window for data in encoded_texts for window in sliding_windows(data, length)
    )
    for (doc_id, _), data in zip(docs, encoded_texts):
        removed_mask = bytearray(len(data))
        for start, window in enumerate(sliding_windows(data, length)):
            if window_counts[window] > 1:
                removed_mask[start : start + length] = b"\1" * length
        deduplicated_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        yield doc_id, len(data), sum(removed_mask), sum(
            flag for flag, _ in groupby(removed_mask)
        ), sha256_hex(deduplicated_bytes)


def encodings(docs):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    for doc_id, text in docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        yield doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(
            tokenizer.decode(ids, skip_special_tokens=False)
        )


def shingle_set(text, width=5):
    words = tuple(split_words(ascii_lower(text)))
    return set(sliding_windows(words, min(width, len(words)))) if words else set()


def links(docs, percent=75, width=5):
    shingle_sets = [shingle_set(text, width) for _, text in docs]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(a & b)) and 100 * overlap >= percent * (
            len(a) + len(b) - overlap
        ):
            yield i, j


def components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            component_by_node[a] |= component_by_node[b]
            component_by_node.update(
                dict.fromkeys(component_by_node[b], component_by_node[a])
            )
    return component_by_node


def near_duplicates(docs, percent=75, width=5):
    component_by_node = components(range(len(docs)), links(docs, percent, width))
    for i, (doc_id, text) in enumerate(docs):
        member_ids = [
            docs[member][0]
            for member in component_by_node[i]
            if docs[member][0] is not None
        ]
        yield doc_id, len(shingle_set(text, width)), min(member_ids, default=None)


def contamination(docs, items, width=13):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    item_ids_by_ngram = {}
    for item_id, text in items:
        if words := tokenize(text):
            for ngram in sliding_windows(words, min(width, len(words))):
                item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    ngram_sizes = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in docs:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start, ngram in enumerate(sliding_windows(words, size)):
                if ngram in item_ids_by_ngram:
                    hit_positions |= covered_positions([start], size)
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        yield doc_id, len(words), len(hit_positions), len(matched_ids), sha256_hex(
            ",".join(sorted(map(str, matched_ids)))
        ), is_contaminated


def archived_pages(pages):
    for page_id, html in pages:
        payload = (html or "").encode()
        matching_ids = [
            other_id
            for other_id, other_html in pages
            if (other_html or "") == (html or "") and other_id is not None
        ]
        is_revisit = (
            len(payload) >= 100 and matching_ids and page_id != min(matching_ids)
        )
        yield page_id, len(payload), sha256_hex(payload), *(
            ("revisit", min(matching_ids)) if is_revisit else ("response", None)
        )
