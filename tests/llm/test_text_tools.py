"""Token counts, chat text, licences, repeated passages and vectors on small rows made up for the tests."""

import hashlib
import os

import numpy as np
import pytest

from recordweave.llm import chat_format, licenses, line_chunks, token_counts, vector_links

DOCS = "doc_id bigint, text string, license string, line int"


def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("chunk, overlap", [(20, 3), (50, 10), (7, 1)])
def test_spliced_counts_equal_whole_texts(chunk, overlap):
    counter = token_counts.PieceCounter(tokenizer(), chunk, overlap)
    parts = [" ", "  ", "\n", "a", "the", "ing", "中", "文", "①", "▁", ".", "!!!", "x" * 7, "1", "</s>", "the cat", "th"]
    rng = np.random.default_rng(2)
    texts = ["".join(rng.choice(parts, rng.integers(0, 120))) for _ in range(500)] + ["x" * 3000, "中" * 500, " " * 700, "", None]
    assert counter.count(texts) == [len(ids) for ids in counter.model.encode([text or "" for text in texts])]


def test_token_counts_of_documents(spark):
    docs = spark.createDataFrame([(1, None, "l", 1), (2, "", "l", 1), (3, "é a", "l", 1), (3, "é a", "l", 1), (None, "word " * 30_000, "l", 1)], DOCS)
    rows = sorted(map(tuple, token_counts.token_counts(docs, tokenizer()).collect()), key=str)
    assert rows[:4] == [(1, 0, 0, False), (2, 0, 0, False), (3, 4, 2, False), (3, 4, 2, False)]
    assert rows[4][1] == 150_000 and rows[4][3]
    assert token_counts.token_counts(docs.limit(0), tokenizer()).count() == 0


def test_chat_text_reads_back():
    # Made-up turns that hold the template's own marks, whole and in pieces.
    parts = ["<|im_end|>", "<|im_start|>", "<\\|im_end|>", "\\", "\n", "<", "|im_end|>", "user", "\\n", ">"]
    rng = np.random.default_rng(4)
    for _ in range(3000):
        turns = [("".join(rng.choice(parts, rng.integers(0, 4))), "".join(rng.choice(parts, rng.integers(0, 6)))) for _ in range(rng.integers(1, 4))]
        assert [turn[:2] for turn in chat_format.parse(chat_format.render(turns))] == turns
    plain = [("user", "a < b"), ("assistant", "no \\ marks")]
    assert chat_format.render(plain) == "<|im_start|>user\na < b<|im_end|>\n<|im_start|>assistant\nno \\ marks<|im_end|>\n"


def test_conversation_digests(spark):
    # Made-up chat rows: out of order, repeated, with nulls.
    rows = [(1, 1, "assistant", "b<|im_end|>", 0), (1, 0, "user", None, 0), (1, 2, "assistant", "c", 0), (1, 2, "assistant", "c", 0), (2, None, None, "x", 0), (None, 0, "user", "y", 0)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, formatted int")
    found = {row.conv_id: row for row in chat_format.read_back(chat_format.format_conversations(turns)).collect()}
    sha256 = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1].n_turns == 4 and found[1].loss_chars == 13 and found[1].loss_sha256 == sha256("b<|im_end|>cc")
    assert found[1].turns_sha256 == sha256("user\n\nassistant\nb<|im_end|>\nassistant\nc\nassistant\nc\n")
    assert found[2].turns_sha256 == sha256("\nx\n") and found[2].loss_chars == 0 and found[None].n_turns == 1
    assert chat_format.format_conversations(turns.limit(0)).count() == 0


def test_license_statements(spark):
    notice = licenses.STATEMENTS["MIT permission"]
    words = notice.split()
    changed = " ".join(word for i, word in enumerate(words) if i % 9)
    texts = {
        1: "text before\nLicensed under CC BY-NC 4.0.\nand after",
        2: "released UNDER the mit license. Later again: Released under the MIT License",
        3: f"of the software {changed} the end",
        4: "the license of a version under which this is released",
        5: None,
        6: "",
        7: " ".join(words[: len(words) // 2]),
        8: "the of and " * 20_000 + licenses.STATEMENTS["GPL-3.0"],
    }
    docs = spark.createDataFrame([(doc_id, text, "l", 1) for doc_id, text in texts.items()], DOCS)
    found = sorted((row.doc_id, row.license, row.first_word, row.last_word) for row in licenses.license_statements(docs).collect())
    assert [row[:2] for row in found] == [(1, "CC-BY-NC-4.0"), (2, "MIT"), (2, "MIT"), (3, "MIT permission"), (8, "GPL-3.0")]
    assert found[0][2:] == (2, 9) and found[1][2:] == (0, 5) and found[2][2:] == (7, 12)
    assert licenses.license_statements(docs.limit(0)).count() == 0


def test_notices_and_whole_licenses_are_named(spark):
    texts = licenses.full_texts()
    expected = {
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.": "GPL-3.0 grant",
        "This page is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0 notice",
        "Released under the Apache License": "Apache",
        "Released under the Unheard-of License": None,
    } | {f"before {texts[name]} after": name for name in ("AGPL-3.0 text", "BSD-3-Clause text", "CC0-1.0 text", "GPL-3.0 text", "LGPL-2.1 text", "MPL-2.0 text")}
    docs = spark.createDataFrame([(k, text, "l", 1) for k, text in enumerate(expected)], DOCS)
    found = sorted((row.doc_id, row.license) for row in licenses.license_statements(docs).collect())
    assert found == [(k, name) for k, name in enumerate(expected.values()) if name]


def test_alignment_pairs_rise_and_match():
    rng = np.random.default_rng(3)
    for _ in range(300):
        text, statement = ([b"%d" % k for k in rng.integers(0, 12, n)] for n in rng.integers(0, 25, 2))
        pairs = licenses.align(text, statement)
        assert all(text[a] == statement[b] for a, b in pairs)
        assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))
    assert len(licenses.align(list(b"abcdefg"), list(b"abcdefg"))) == 7


def test_repeated_passages_go_and_clean_text_stays(spark):
    rng = np.random.default_rng(8)
    line = lambda n: " ".join(f"w{k}" for k in rng.integers(0, 10_000, n))
    long_line, passage, common = line(60), [line(12) for _ in range(12)], line(10)
    clean = {k: "\n".join([line(8), common, line(9)]) for k in range(5)}
    texts = {**clean, 10: "\n".join([line(7), long_line, line(5)]), 11: "\n".join([long_line, line(6)]), 12: f"{line(3)}\n{long_line}\n", 13: None, 14: ""}
    texts |= {20: "\n".join([line(9), *passage, line(4)]), 21: "\n".join([line(5), line(6), *passage])}
    docs = spark.createDataFrame([(doc_id, text, "l", 1) for doc_id, text in texts.items()], DOCS)
    found = {row.doc_id: row for row in line_chunks.remove_repeated_chunks(docs).collect()}
    for doc_id in (*clean, 10, 13, 14, 20):
        assert found[doc_id].text == texts[doc_id] and found[doc_id].removed_lines == 0
    assert found[11].text == texts[11].split("\n")[1] and found[11].removed_words == 60
    assert found[12].text == texts[12].replace(f"{long_line}\n", "")
    assert found[21].removed_lines == 12 and found[21].text == "\n".join(texts[21].split("\n")[:2])
    assert line_chunks.remove_repeated_chunks(docs.limit(0)).count() == 0


def test_short_lines_that_repeat_together_go(spark):
    rng = np.random.default_rng(9)
    line = lambda n: " ".join(f"w{k}" for k in rng.integers(0, 10_000, n))
    pair, again = f"{line(43)}\n{line(49)}", line(6)
    texts = {k: f"{line(k + 3)}\n{pair}\n{line(9)}" for k in range(20)} | {30: "\n".join([again] * 9)}
    docs = spark.createDataFrame([(doc_id, text, "l", 1) for doc_id, text in texts.items()], DOCS)
    found = {row.doc_id: row.text for row in line_chunks.remove_repeated_chunks(docs).collect()}
    assert found[0] == texts[0] and found[30] == "\n".join([again] * 3)
    assert all(found[k] == texts[k].replace(f"{pair}\n", "") for k in range(1, 20))


def test_chunks_cover_every_passage():
    rng = np.random.default_rng(10)
    for _ in range(200):
        sizes = rng.choice([0, 1, 4, 9, 14, 15, 49, 50, 70], rng.integers(1, 12)).tolist()
        chunks = line_chunks.line_chunks("\n".join("w " * n for n in sizes).encode())
        is_passage = lambda a, b: max(sizes[a:b]) >= 50 or (sum(n > 0 for n in sizes[a:b]) > 1 and sum(sizes[a:b]) >= 15)
        assert len(set(chunks)) == len(chunks) and all(is_passage(a, b) for a, b in chunks)
        for a in range(len(sizes)):
            for b in range(a + 1, len(sizes) + 1):
                covered = {i for first, end in chunks if a <= first and end <= b for i in range(first, end)}
                assert not is_passage(a, b) or covered >= {i for i in range(a, b) if sizes[i]}
    assert line_chunks.line_chunks(None) == line_chunks.line_chunks(b"") == []


def test_vector_links_equal_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(30, 64))
    vectors = np.concatenate([centres + rng.normal(size=centres.shape) * noise for noise in (0, 0.05, 0.1, 0.15, 0.2)] + [centres[:5]])
    rows = [(k, x.tolist(), k % 3, 1) for k, x in enumerate(vectors)]
    odd = [None, [0.0] * 64, [float("nan")] * 64, [1e300] * 64, [1e300] * 64, [], [1.0, None], vectors[0].tolist()]
    rows += [(200 + k, x, None if k == 7 else 0, 1) for k, x in enumerate(odd)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int, keys int")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.arange(len(unit)) % 3
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(len(unit), dtype=bool)
    component = np.arange(len(unit))
    for _ in component:
        component = np.array([min([component[i], *component[near[i]]]) for i in range(len(component))])
    expected = {(i, int(near[i].sum()), int(component[i]), int(component[i]) == i) for i in range(len(unit))}
    expected |= {(200 + k, 0, 200 + k, True) for k in (0, 1, 2, 5, 6, 7)} | {(203, 1, 203, True), (204, 1, 203, False)}
    for part in (1000, 3):
        monkeypatch.setattr(vector_links, "BUCKET_PART", part)
        assert {tuple(row) for row in vector_links.vector_links(frame).collect()} == expected
    assert vector_links.vector_links(frame.limit(0)).count() == 0


@pytest.mark.parametrize("size", [64, 384, 768])
def test_vectors_of_any_length_are_found_by_few_keys(size):
    rng = np.random.default_rng(size)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    ours, noise = unit(rng.normal(size=(2000, size))), rng.normal(size=(2000, size))
    noise = unit(noise - (noise * ours).sum(axis=1, keepdims=True) * ours)
    theirs = 0.98 * ours + np.sqrt(1 - 0.98**2) * noise
    keys, near = vector_links.lattice_keys(ours), vector_links.lattice_keys(theirs)
    assert (keys[:, :, None] == near[:, None, :]).any(axis=(1, 2)).mean() > 0.97
    unrelated = np.roll(keys, 1, axis=0)
    assert (keys[:, :, None] == unrelated[:, None, :]).any(axis=(1, 2)).mean() < 0.005


def test_groups_around_one_node_are_joined(spark):
    from recordweave.llm.components import component_ids

    # One node has 3,000 partners, which is more than are gathered by key; a chain follows.
    links = [(0, i) for i in range(1, 3001)] + [(i, i + 1) for i in range(5000, 5040)] + [(7, 7), (3000, 4000)]
    found = {row.node: row.component for row in component_ids(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in [*range(3001), 4000]} | {i: 5000 for i in range(5000, 5041)}
