"""Text operators against plain Python versions, on small made-up texts with odd rows."""

from __future__ import annotations

import collections
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import bpe, decontaminate, hidden_markov, line_dedup, personal_data, prefix_tree, quality
from ledgerflow.llm import sentence_spans, shards, url_filter
from ledgerflow.llm.components import connected_components
from ledgerflow.llm.labelled_urls import site_urls, sites
from ledgerflow.llm.queries import filter_urls

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, row string, size int"
SYLLABLES = ["ba", "Do", "ki", "lu", "é", "ß", "Mo", "ne", "ra", "ti"]


def _prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=3)) + ("." if rng.random() < 0.1 else "") for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Texts with copies, near copies, shared lines and NULLs; columns beyond the text clash with results."""
    rng = random.Random(5)
    line = "This Line stands in several documents of the test."
    base = _prose(rng, 120)
    words = base.split()
    texts = [None, "", " \n\t", "one", "one", "two words", _prose(rng, 3000), base, base, base.upper().replace("É", "é").replace("SS", "ß")]
    texts += [" ".join([*words[:i], "new", *words[i + 1 :]]) for i in (3, 40, 80)]
    texts += [f"{_prose(rng, 30)}\n {line} \n{line.upper()}\n{_prose(rng, 20)}" for _ in range(5)]
    texts += [f"{_prose(rng, 60)} {' '.join(words[20:60])} {_prose(rng, 60)}" for _ in range(3)]
    texts += ["ha " * 50, "# $ | " * 30]
    out = [(i, text, "en" if i % 3 else None, "web" if i % 2 else "book", "x", "y", 1) for i, text in enumerate(texts)]
    return [*out, out[8], out[14], (None, texts[14], None, None, None, None, None), (7, "another text under a used id", "en", "web", None, None, 2)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def _lower(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _counter(df, *columns):
    return collections.Counter(tuple(r) for r in df.select(*columns).collect())


def test_lines_stay_in_the_document_with_the_largest_id(docs, rows):
    holders = collections.defaultdict(set)
    for row in rows:
        for line in (row[1] or "").split("\n"):
            if len(key := _lower(line.strip(" \t\n\x0b\f\r"))) >= 20:
                holders[key].add(-1 if row[0] is None else row[0])
    want = collections.Counter()
    for row in rows:
        own = -1 if row[0] is None else row[0]
        kept = [x for x in (row[1] or "").split("\n") if len(h := holders.get(_lower(x.strip(" \t\n\x0b\f\r")), ())) < 3 or max(h) == own]
        want[row[0], "\n".join(kept)] += 1
    got = line_dedup.drop_repeated_lines(docs)
    assert _counter(got, "source.doc_id", "text") == want
    assert got.where("n_dropped > 0").count() > 0


def _similar_groups(rows):
    sets = []
    for row in rows:
        words = _words(_lower(row[1]))
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    group, links = list(range(len(rows))), [0] * len(rows)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                links[i], links[j] = links[i] + 1, links[j] + 1
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None), default=None) for g in group}
    return collections.Counter((r[0], len(s), least[g] if s else r[0], n) for r, s, g, n in zip(rows, sets, group, links, strict=True))


@pytest.mark.parametrize("tree", [1000, 2])
def test_near_copies_equal_brute_force(docs, rows, monkeypatch, tree):
    """Also with trees of two sets, so that every larger group is compared block by block."""
    monkeypatch.setattr(prefix_tree, "TREE", tree)
    assert _counter(prefix_tree.near_copies(docs), "doc_id", "n_shingles", "component_id", "n_links") == _similar_groups(rows)


@pytest.mark.parametrize(("tree", "held"), [(1000, 64_000_000), (7, 2_000)])
def test_no_link_is_lost_among_many_variants(spark, monkeypatch, tree, held):
    """Cuts and changes of one text, from a fifth of its length to all of it: some are linked, most only over others."""
    monkeypatch.setattr(prefix_tree, "TREE", tree)
    monkeypatch.setattr(prefix_tree, "HELD", held)
    rng = random.Random(12)
    words = _prose(rng, 150).split()
    texts = []
    for _ in range(150):
        first = rng.randrange(30)
        text = words[first : first + rng.randrange(30, 130)]
        for _ in range(rng.randrange(3)):
            text[rng.randrange(len(text))] = "new"
        texts.append(" ".join(text))
    rows = [*enumerate(texts), (200, texts[0]), (201, texts[0])]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    want = _similar_groups(rows)
    assert _counter(prefix_tree.near_copies(df), "doc_id", "n_shingles", "component_id", "n_links") == want
    assert max(n for *_, n in want) > 10


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(1, 40)]
    star = [(100, i) for i in range(101, 150)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(path + star + path, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 150)}}


def test_repeated_passages_stay_once(spark):
    rng = random.Random(9)
    passage = " ".join(_prose(rng, 9).replace(".", "") + "." for _ in range(7)) + "\n"
    own = [" ".join(_prose(rng, 12).replace(".", "") + "." for _ in range(4)) + "\n" for _ in range(4)]
    texts = {1: own[0] + passage, 2: passage + own[1], 3: own[2] + passage + own[3] + passage, 4: None, 5: "Short. Short."}
    df = spark.createDataFrame([*texts.items(), (5, "Short. Short."), (1, texts[1])], "doc_id long, text string")
    got = sentence_spans.drop_repeated_passages(df).select("source.doc_id", "text").collect()
    want = {1: texts[1], 2: own[1], 3: own[2] + own[3], 4: None, 5: "Short. Short."}
    assert sorted(map(tuple, got), key=str) == sorted([*want.items(), (5, want[5]), (1, want[1])], key=str)


def test_repeated_passages_may_begin_and_end_inside_sentences(spark):
    """A passage with sentences of 31, 6 and 16 words, pasted between unfinished texts."""
    rng = random.Random(4)
    plain = [_prose(rng, n).replace(".", "") for n in (31, 6, 16, 40, 12, 30)]
    passage = ". ".join(plain[:3])
    texts = {1: f"{plain[3]} {passage} {plain[4]}", 2: f"{plain[4]} {passage} {plain[5]}", 3: "ha " * 60, 4: " ".join(passage.split()[3:27])}
    df = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n) for r in sentence_spans.drop_repeated_passages(df).select("source.doc_id", "text", F.size("removed").alias("n")).collect()}
    assert got == {1: (texts[1], 0), 2: (f"{plain[4]} {plain[5]}", 1), 3: ("ha " * 25, 1), 4: (texts[4], 0)}


def _without_repeats(texts, width):
    """Each text without the words that lie in a run of ``width`` words seen before, in the order of ids."""
    seen, out = {}, {}
    for i in sorted(texts):
        words = [(w.start(), w.group().lower()) for w in re.finditer(r"\S+", texts[i] or "")]
        gone = set()
        for at in range(len(words) - width + 1):
            run = tuple(word for _, word in words[at : at + width])
            first = seen.setdefault(run, (i, at))
            if first != (i, at):
                gone |= {at + k for k in range(width) if first[0] != i or at + k >= first[1] + width}
        starts = [*(start for start, _ in words), len(texts[i] or "")]
        kept = "".join(texts[i][starts[k] : starts[k + 1]] for k in range(len(words)) if k not in gone)
        out[i] = texts[i] and texts[i][: starts[0]] + kept
    return out


def test_repeated_passages_equal_brute_force(spark):
    """Random cuts of a few sources, pasted anywhere, with whole copies and repeats within a text."""
    rng = random.Random(12)
    pool = [_prose(rng, 80).split() for _ in range(6)]
    texts = {}
    for i in range(120):
        if i > 20 and rng.random() < 0.3:
            texts[i] = texts[rng.randrange(i)]
            continue
        words = []
        for _ in range(rng.randrange(5)):
            source, at = rng.choice(pool), rng.randrange(70)
            words += source[at : at + rng.randrange(40)] + _prose(rng, rng.randrange(8)).split()
        texts[i] = rng.choice(["", " ", "\n"]) + rng.choice([" ", "\n", " \t"]).join(words) + rng.choice(["", " "])
    df = spark.createDataFrame([*texts.items(), (3, texts[3]), (500, None)], "doc_id long, text string").repartition(5)
    want = _without_repeats(texts, 7) | {500: None}
    got = sentence_spans.drop_repeated_passages(df, 7).select("source.doc_id", "text").collect()
    assert {r.doc_id: r.text for r in got} == want and len(got) == len(want) + 1


def test_personal_data_spans(spark):
    """Addresses and numbers are made up for the test."""
    texts = {
        "a@b.example, c@d and e.f+g@h-i.example.org.": ["email:0:11", "email:21:42"],
        "1.2.3.4.5.6.7.8 999.1.1.1 10.0.0.255": ["ip:0:7", "ip:8:15", "ip:26:36"],
        "4111 1111 1111 1111 or 4111-1111-1111-1112": ["card:0:19"],
        "call +1 (555) 010-0199 now": ["phone:5:22"],
        "Account no. 12345678 at https://me:secret@host.example/": ["account:12:20", "login:32:41", "email:35:54"],
        None: [],
        "": [],
    }
    df = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("key", F.col("text"))
    for row in personal_data.find_personal_data(df).collect():
        assert [f"{s.kind}:{s.start}:{s.stop}" for s in row.spans] == texts[row.key]


def test_columns_named_like_results_are_replaced(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    df = spark.createDataFrame([(1, "mail a@b.example", "x", "y", "z")], "doc_id long, text string, spans string, ids string, decoded string")
    (found,) = personal_data.find_personal_data(df).collect()
    assert (found.doc_id, found.ids, found.spans[0].kind) == (1, "y", "email")
    (tokens,) = bpe.tokenize(df, file).collect()
    assert tokens.spans == "x" and tokens.decoded.startswith("mail") and len(tokens.ids) % 4 == 0


def test_tokens_equal_the_tokenizers_library(spark, docs, rows):
    tokenizers = pytest.importorskip("tokenizers")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known = tokenizers.Tokenizer.from_file(file)
    rng = random.Random(1)
    odd = ["<|endoftext|>x<|startoftext|>", "aaaaaaaaaaa" * 9, "ΟΔΥΣΣΕΥΣ İ I'LL don't 123 ½", "\x1c a　b\x85"]
    odd += ["".join(rng.choices("abeinorst'é -", k=40)) for _ in range(300)]
    both = [row[1] for row in rows] + odd
    df = spark.createDataFrame([(i, t) for i, t in enumerate(both)], "i int, text string")
    for row in bpe.tokenize(df, file).collect():
        want = known.encode(both[row.i] or "", add_special_tokens=False).ids
        assert list(memoryview(bytes(row.ids)).cast("I")) == want
        assert row.decoded == known.decode(want, skip_special_tokens=False)


def test_hidden_markov_model_beats_word_counts_on_held_out_text(spark):
    """Two invented languages take turns by text; only a model with states can follow them."""
    rng = random.Random(2)
    vocabulary = [[f"{c}{i}" for i in range(60)] for c in "ab"]
    texts = [" ".join(rng.choices(vocabulary[i % 2], k=40)) for i in range(200)] + ["unseen", None, ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    out = hidden_markov.score_texts(df, F.col("doc_id") % 5 != 0).select("source.doc_id", "n_tokens", "n_known", "base_score", "score").collect()
    assert {r.doc_id: r.n_tokens for r in out if r.doc_id >= 199} == {199: 41, 200: 2, 201: 1, 202: 1}
    held = [r for r in out if r.doc_id % 5 == 0 and r.doc_id < 200]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) * 0.95
    assert next(r for r in out if r.doc_id == 200).n_known == 1


def test_every_training_round_reads_all_documents(spark, monkeypatch):
    """Above 4,000 documents as well as below."""
    read, one_round = [], hidden_markov._train_round
    monkeypatch.setattr(hidden_markov, "_train_round", lambda docs, *rest: read.append(docs.count()) or one_round(docs, *rest))
    hidden_markov.score_texts(spark.range(4500).selectExpr("id AS doc_id", "concat('w', id % 7, ' x') AS text"), F.lit(True))
    assert read and set(read) == {4500}


def test_probabilities_of_all_short_texts_sum_to_one():
    np = pytest.importorskip("numpy")
    model = hidden_markov._new_model(np.array([0.5, 0.3, 0.2]))
    texts = [np.array([a, b, c]) for a in range(3) for b in range(3) for c in range(3)]
    assert abs(sum(10 ** model.log_likelihood(texts)) - 1) < 1e-9


def test_shards_have_equal_counts_and_mixtures(spark):
    rows = [(i % 90, f"t{i % 50}", "hot" if i % 3 else ["a", "b", None][i % 9 // 3]) for i in range(900)]
    out = shards.interleave_shards(spark.createDataFrame(rows, "doc_id long, text string, source string"), 7).collect()
    by = collections.defaultdict(list)
    for r in out:
        by[r.shard].append(r.slot)
    assert sorted(map(len, by.values())) == [128, 128, 128, 129, 129, 129, 129]
    assert all(sorted(slots) == list(range(len(slots))) for slots in by.values())
    assert shards.interleave_shards(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_quality_counts_and_limits(docs, rows):
    measured = quality.measure(docs)
    got = _counter(measured, "source.doc_id", measured.n_words, "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    want = collections.Counter()
    for row in rows:
        text, words = row[1] or "", _words(row[1])
        lines = [x for x in text.split("\n") if _words(x)]
        runs = collections.Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        hit = {i + k for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for k in range(5)}
        want[row[0], len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit)] += 1
    assert got == want
    judged = quality.judge(measured, quality.group_limits(measured)).select("source.text", "kept").collect()
    kept = {r.text: r.kept for r in judged}
    assert kept[rows[6][1]] and not kept["# $ | " * 30] and not kept["ha " * 50] and not kept[None]


@pytest.mark.parametrize("sent_to_all", [1_000_000, 0])
def test_benchmark_runs_are_found_word_by_word(spark, docs, rows, monkeypatch, sent_to_all):
    """Also where the items' shingles are too many to send them to every task."""
    monkeypatch.setattr(decontaminate, "BROADCAST_SHINGLES", sent_to_all)
    base = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(rows[7][1]))
    items = [(1, " ".join(base[20:45])), (2, "Two, WORDS!"), (3, None), (4, " ".join(base[50:59] + ["other"])), (5, ""), (1, " ".join(base[20:45])), (6, "one")]
    windows = collections.defaultdict(set)
    for item, text in items:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
        for i in range(max(len(words) - 9, 1) if words else 0):
            windows[tuple(words[i : i + 10])].add(str(item))
    want = collections.Counter()
    for row in rows:
        words, hit, ids = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(row[1])), set(), set()
        for run, owners in windows.items():
            for i in range(len(words) - len(run) + 1):
                if tuple(words[i : i + len(run)]) == run:
                    hit |= set(range(i, i + len(run)))
                    ids |= owners
        want[row[0], len(words), len(hit), ",".join(sorted(ids))] += 1
    table = spark.createDataFrame(items, "item_id long, text string")
    marked = decontaminate.mark_contaminated(docs, table)
    assert _counter(marked, "source.doc_id", marked.n_words, "n_hit", F.array_join("item_ids", ",")) == want
    assert decontaminate.mark_contaminated(docs, table.where("false")).where("n_hit > 0").count() == 0


def test_very_long_texts(spark):
    """A text of 200,000 words with passages of an item at its ends and across pieces, and one of 60,000 shared lines."""
    words = [f"w{i * 7919 % 200_003}" for i in range(200_000)]
    item = [f"q{i}" for i in range(12)]
    for at in (0, decontaminate.PIECE * 9 - 5, len(words) - 12):
        words[at : at + 12] = item
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    marked = decontaminate.mark_contaminated(spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string"), items)
    assert _counter(marked, "n_words", "n_hit") == {(200_000, 36): 1}
    # Every seventh thousand of lines is each text's own, so that the stored bits have gaps.
    texts = {i: [f"this line stands in every text {n}" if n // 1000 % 7 else f"{i}-{n}" for n in range(60_000)] for i in range(3)}
    df = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in texts.items()], "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(df).select("source.doc_id", "text").collect()}
    assert got == {i: "\n".join(line for line in lines if i == 2 or line[0] != "t") for i, lines in texts.items()}


def test_url_rules_win_and_the_classifier_learns_the_rest(spark):
    rule = url_filter.Rule
    rules = [rule("allow", "com"), rule("block", "bad.com", "/en/"), rule("allow", "www.bad.com", "/en/")]
    urls = {
        "http://a.COM/x?y": "allow", "https://bad.com/en/1": "block", "https://m.bad.com/en/1#f": "block",
        "https://www.bad.com/en/": "allow", "https://spamshop.org/buy77": "block", "https://library.org/read5": "allow",
    }
    labelled = [(f"https://spamshop.org/buy{i}", True) for i in range(30)] + [(f"https://library.org/read{i}", False) for i in range(30)]
    labels = spark.createDataFrame([*labelled, (None, True)], "url string, blocked boolean")
    pages = spark.createDataFrame([(u,) for u in [*urls, None, "no scheme"]], "url string")
    out = {r[0]: r for r in url_filter.judge_urls(pages, rules, labels).select("source.url", "host", "path", "rule", "verdict").collect()}
    assert {u: out[u].verdict for u in urls} == urls
    assert out["http://a.COM/x?y"][1:4] == ("a.com", "/x", "com/") and out[None][1:4] == ("", "", None)
    assert url_filter.judge_urls(pages, [], labels.where("false")).where("verdict = 'allow'").count() == len(urls) + 2


def test_url_labels_tell_sites_they_were_not_trained_on(spark):
    """Every fifth labelled site is held out."""
    urls = [(url, blocked, i % 5 == 0) for i, (name, blocked) in enumerate(sites()) for url in site_urls(name)]
    table = spark.createDataFrame(urls, "url string, blocked boolean, held_out boolean")
    out = url_filter.judge_urls(table.where("held_out"), [], table.where("NOT held_out")).select("source.blocked", "verdict").collect()
    for blocked in (True, False):
        right = [(r.verdict == "block") == blocked for r in out if r.blocked == blocked]
        assert sum(right) >= 0.8 * len(right)


def test_ordinary_pages_pass_under_every_domain_and_language(spark, tmp_path):
    """The pages are made up for the test; no rule decides those under .org and the German ones under .net."""
    ends = [("org", "en"), ("org", "fr"), ("org", "es"), ("net", "de"), ("net", "en")]
    urls = {f"https://{name}.example.{end}/{lang}/12": verdict for end, lang in ends for name, verdict in (("river-history", "allow"), ("casino-pills", "block"))}
    spark.createDataFrame([(i, url) for i, url in enumerate(urls)], "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: r.verdict for r in filter_urls(spark, str(tmp_path)).collect()}
    assert got == dict(enumerate(urls.values()))
