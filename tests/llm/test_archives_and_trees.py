"""Web archives, document manifests and conversation trees against plain Python versions. All texts are made up."""

from __future__ import annotations

import collections
import glob
import hashlib
import os
import random
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import conversation_trie, manifest, web_archive


def _sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


@pytest.fixture
def folder(tmp_path):
    return f"file://{tmp_path}/out"


PAGES = "page_id long, url string, html string, payload string, refers_to int"


@pytest.fixture(scope="module")
def pages():
    rng = random.Random(3)
    same, huge = "<p>é " + "same " * 40, "".join(rng.choices("abc é\r\n\0", k=300_000))
    texts = [same, None, "", "short", "short", same, huge, "\r\n\r\nWARC/1.1\r\n\r\n", same]
    rows = [(10 - i, f"http://a.example/{i}\r\nx", text, "x", 1) for i, text in enumerate(texts)]
    return [*rows, rows[-1], (None, None, same, None, None)]


def test_pages_come_back_from_packages(spark, pages, folder):
    """With NULLs, repeated rows, line breaks in URLs and columns that clash with those of records."""
    web_archive.write_packages(spark.createDataFrame(pages, PAGES).repartition(3), folder)
    records = web_archive.read_packages(spark, folder)
    got = collections.Counter((r.record_id, r.record_type, r.refers_to, r.payload_digest, r.payload_bytes) for r in records.collect())
    want = collections.Counter()
    for page_id, _, text, *_ in pages:
        payload = text or ""
        keeper = min(p[0] for p in pages if p[2] == text and p[0] is not None)
        again = len(payload.encode()) >= 100 and page_id != keeper
        name = f"urn:page:{'' if page_id is None else page_id}"
        want[name, "revisit" if again else "response", f"urn:page:{keeper}" if again else None, _sha(payload), len(payload.encode())] += 1
    assert got == want
    restored = collections.Counter(bytes(r.payload) for r in web_archive.with_payloads(records).collect())
    assert restored == collections.Counter((text or "").encode() for _, _, text, *_ in pages)


def test_packages_are_plain_zip_files(spark, pages, folder):
    web_archive.write_packages(spark.createDataFrame(pages, PAGES).coalesce(1), folder)
    (file,) = glob.glob(f"{folder.removeprefix('file://')}/part-*")
    with zipfile.ZipFile(file) as package:
        assert package.testzip() is None
        assert package.namelist() == [web_archive.DATA, web_archive.INDEX]


def test_small_packages_of_other_programs_are_read(spark, tmp_path):
    """Without ZIP64 structures, with a comment, a sort key in the index and records that are not compressed."""
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    with zipfile.ZipFile(tmp_path / "a.wacz", "w") as package:
        package.writestr("archive/a.warc", record * 2)
        package.writestr("indexes/a.cdxj", "".join(f'com,x)/ 2024 {{"filename": "a.warc", "offset": "{i * len(record)}", "length": "{len(record)}"}}\n' for i in (0, 1)))
        package.comment = b"made for a test"
    got = web_archive.read_packages(spark, f"file://{tmp_path}").collect()
    assert [(r.record_id, r.record_type, bytes(r.payload), r.url) for r in got] == [("urn:x:1", "resource", b"hi", None)] * 2


def test_compressed_members_are_refused():
    with zipfile.ZipFile(out := pa.BufferOutputStream(), "w", zipfile.ZIP_DEFLATED) as package:
        package.writestr("archive/a.warc", "x" * 100)
    data = out.getvalue()
    with pytest.raises(ValueError, match="compressed"):
        web_archive.members_of(pa.BufferReader(data), data.size)


def test_no_pages_make_no_records(spark, folder):
    web_archive.write_packages(spark.createDataFrame([], PAGES), folder)
    assert web_archive.read_packages(spark, folder).count() == 0


DOCS = "doc_id long, source string, lang string, n_chars long, text string, digest string, number string, tree int"


def _tree(leaves: list[str]) -> tuple[str, list[list]]:
    """Root of the leaves, and for each the (digit, others) steps up to it."""
    steps, below, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        runs = [range(at, min(at + 8, len(nodes))) for at in range(0, len(nodes), 8)]
        for run in runs:
            for digit, node in enumerate(run):
                for leaf in below[node]:
                    steps[leaf].append((digit, [nodes[i] for i in run if i != node]))
        nodes, below = [_sha(*[nodes[i] for i in run]) for run in runs], [[leaf for i in run for leaf in below[i]] for run in runs]
    return nodes[0], steps


def test_proofs_lead_from_every_document_to_the_root(spark, folder):
    """Trees of 1, 8, 9 and 70 leaves, with NULLs, repeated rows and clashing column names."""
    rows = [(i, "web", lang, i, f"Text {i} é", "x", "y", 0) for lang, n in (("a", 1), ("b", 8), ("é", 9), (None, 68)) for i in range(n)]
    rows += [(None, None, None, None, None, None, None, None), rows[-1]]
    stored = manifest.write_manifest(spark.createDataFrame(rows, DOCS).repartition(3), folder, [F.col("text")])
    got = stored.prove(stored.leaves()).withColumn("again", manifest.fold(F.col("digest"), F.col("proof")))
    got = got.withColumn("wrong", manifest.fold(F.sha2("digest", 256), F.col("proof"))).collect()

    trees = collections.defaultdict(list)
    for row in rows:
        leaf = _sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])
        trees[row[2]].append((row[0] is not None, row[0] or 0, leaf))
    names = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    built = {lang: _tree([leaf for *_, leaf in sorted(trees[lang])]) for lang in names}
    root, above = _tree([built[lang][0] for lang in names])
    want = collections.Counter()
    for lang, last in zip(names, above, strict=True):
        for (*_, leaf), steps in zip(sorted(trees[lang]), built[lang][1], strict=True):
            want[leaf, built[lang][0], str(steps + last)] += 1
    assert collections.Counter((r.digest, r.subroot, str([(s.digit, s.others) for s in r.proof])) for r in got) == want
    assert {(r.root, r.again) for r in got} == {(root, root)} and all(r.wrong != root for r in got)


def test_some_documents_can_be_proved_and_none_need_to_exist(spark, folder):
    rows = [(i, None, "en" if i else "de", None, str(i), None, None, None) for i in range(40)]
    stored = manifest.write_manifest(spark.createDataFrame(rows, DOCS), folder)
    some = stored.prove(stored.leaves().where("doc_id IN (0, 7)")).collect()
    assert sorted((r.doc_id, len(r.proof)) for r in some) == [(0, 1), (7, 3)]
    empty = manifest.write_manifest(spark.createDataFrame([], DOCS), f"{folder}-empty")
    assert empty.prove(empty.leaves()).count() == 0


def _beginnings(conversations: dict[int, list[tuple[str, str]]]) -> collections.Counter:
    members = collections.defaultdict(list)
    for conv_id in sorted(conversations):
        for depth in range(len(conversations[conv_id]) + 1):
            members[tuple(conversations[conv_id][:depth])].append(conv_id)
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, inside in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(inside) - 1) * len(node[-1][1]) if node else 0
    return collections.Counter(
        (inside[0], len(node), members[node[:-1]][0] if node else None, len(inside), children[node], leaves[node], saved[node],
         _sha(",".join(str(i) for i in inside if len(conversations[i]) == len(node))))
        for node, inside in members.items()
    )


def test_shared_beginnings_equal_a_plain_tree(spark):
    """Random conversations of few different turns, up to three blocks long, and one of 300 turns."""
    rng = random.Random(8)
    turns = {}
    for i in range(300):
        start = turns[rng.randrange(i)] if i and rng.random() < 0.7 else []
        turns[i] = start[: rng.randrange(len(start) + 1)] + [(rng.choice("ua"), rng.choice(["é", "yes", ""])) for _ in range(rng.choice([0, 1, 3, 12]))]
    turns[7], turns[9] = turns[5] * 2, [("u", "long")] * 300
    rows = [(i, at, role, text, "x", 0) for i, own in turns.items() for at, (role, text) in enumerate(own)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string, depth int").repartition(4)
    got = conversation_trie.shared_beginnings(conversation_trie.gather_turns(table)).collect()
    assert collections.Counter(map(tuple, got)) == _beginnings({i: own for i, own in turns.items() if own})


def test_turns_are_ordered_with_null_first_and_may_be_empty(spark):
    rows = [(1, 2, "u", "b"), (1, None, None, None), (1, 2, "u", "a"), (2, None, "", ""), (None, 1, "u", "lost")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    own = conversation_trie.gather_turns(table)
    none = spark.createDataFrame([(3, [])], own.schema)
    got = conversation_trie.shared_beginnings(own.unionByName(none)).collect()
    assert collections.Counter(map(tuple, got)) == _beginnings({1: [("", ""), ("u", "a"), ("u", "b")], 2: [("", "")], 3: []})
    assert conversation_trie.shared_beginnings(own.where("false")).count() == 0
