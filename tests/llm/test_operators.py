"""Each corpus operator against a plain version of itself, on small invented texts with odd ones among them."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from salesframe.llm import chat, decontamination, line_dedup, packing, personal_data, quality, simhash, token_counts
from salesframe.llm import toxicity, url_filter
from salesframe.llm.tokens import Encoder, read_tokenizer

VOCABULARY = "the of and river stone Über café walks 12 bright, under. door!! ### a".split(" ")
# Made-up texts: missing, blank, one word, repeats, all kinds of white space, very long.
ODD = [None, "", " ", "\n\n", "Word", "same same same same same", "a\tb\x0bc\r\nd  e\n f ", "x" * 50_000, "word " * 20_000]


def texts(n: int = 60) -> list[str | None]:
    rng = random.Random(7)
    made = [" ".join(rng.choices(VOCABULARY, k=rng.randint(1, 90))) for _ in range(n)]
    made += [f"{a}\n{made[0]}\n{b}" for a, b in zip(made[:9], made[9:18], strict=True)]
    return made + [t + " end" for t in made[:9]] + made[:5] + ODD


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with columns named like those that operators work with."""
    rows = [(k, t, "kept", 1) for k, t in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, quality int").repartition(3)


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_quality_counts_match_plain_counting(spark, docs):
    model = quality.fit_ngram_model(docs, spark.range(5).toDF("doc_id"), buckets=100)
    found = {r["doc_id"]: r for r in quality.judge_quality(docs, model, into="quality").collect()}
    assert len(found) == len(texts())
    for k, text in enumerate(texts()):
        own = words(text)
        windows = [tuple(own[i:i + 3]) for i in range(len(own) - 2)]
        seen = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        q = found[k]["quality"]
        assert (q["n_words"], q["word_chars"], q["n_dup_lines"], q["n_repeat_words"]) == (
            len(own), sum(map(len, own)), len(lines) - len(set(lines)), len(repeated)), text
        assert q["base_failed"] == (len(own) < 50 or 2 * len(repeated) > len(own)) and found[k]["n_words"] == "kept"


def test_quality_prefers_what_reads_like_trusted_text(spark):
    clean, junk = "the quiet river runs under old stone " * 9, "@@ zz!! qq## kk%% vv&& ww$$ yy** " * 9
    made = spark.createDataFrame([(k, clean if k % 2 else junk) for k in range(40)], "doc_id long, text string")
    model = quality.fit_ngram_model(made, made.where("doc_id % 2 = 1 and doc_id < 20"))
    scores = {r["doc_id"]: r["quality"]["score"] for r in quality.judge_quality(made, model).collect()}
    assert min(scores[k] for k in range(1, 40, 2)) > 0 > max(scores[k] for k in range(0, 40, 2))


def test_every_trusted_document_counts(spark):
    made = spark.range(60_000).selectExpr("id as doc_id", "if(id < 50000, 'old stone', 'neuer Fluss') as text")
    model = quality.fit_ngram_model(made, made)  # with all texts trusted, no n-gram speaks for or against trust
    assert max(map(abs, model.ratios)) < 1e-9


def test_repeated_lines_stay_in_the_first_document_only(docs):
    holders = defaultdict(set)
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    for k, text in enumerate(texts()):
        for line in (text or "").split("\n"):
            holders[key(line)].add(k)
    for row in line_dedup.drop_repeated_lines(docs).collect():
        lines = (row["text"] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < 2 or min(holders[key(x)]) == row["doc_id"]]
        assert tuple(row["lines"]) == (len(lines), len(lines) - len(kept), "\n".join(kept))


@pytest.mark.parametrize("part_chars", [10**6, 200])
def test_benchmark_search_finds_what_comparing_all_windows_finds(spark, docs, part_chars):
    items = [(k, " ".join(words(t)[:25])) for k, t in enumerate(texts()[:12])]
    items += [(90, "river stone"), (91, "a"), (92, "..."), (93, None), (None, "the")]
    windows = defaultdict(set)
    pattern = "[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    for item, text in items:
        own = words(lower(text), pattern)
        for i in range(max(1, len(own) - 9) if own and item is not None else 0):
            windows[tuple(own[i:i + 10])].add(str(item))
    table = spark.createDataFrame(items, "item_id long, text string")
    for row in decontamination.find_benchmark_items(docs, table, part_chars=part_chars).collect():
        own, hit, found = words(lower(row["text"]), pattern), set(), set()
        for width in {len(w) for w in windows}:
            for i in range(len(own) - width + 1):
                if match := windows.get(tuple(own[i:i + width])):
                    hit |= set(range(i, i + width))
                    found |= match
        b = row["benchmark"]
        assert (b["n_words"], b["n_hit"], b["items"]) == (len(own), len(hit), sorted(found))


def test_packing_loses_no_token(docs):
    tokenizer = Tokenizer.from_str(packing.word_tokenizer())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack_documents(docs, packing.word_tokenizer(), capacity=256).collect():
        pieces[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append(row)
    for k, text in enumerate(texts()):
        own = sorted(pieces[k], key=lambda r: r["start"])
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(b"".join(r["token_ids"] for r in own), "<u4").tolist() == ids
        assert [r["start"] for r in own] == np.cumsum([0, *(r["length"] for r in own)])[:-1].tolist()
    for sequence in sequences.values():
        own = sorted(sequence, key=lambda r: r["offset"])
        assert [r["offset"] for r in own] == np.cumsum([0, *(r["length"] for r in own)])[:-1].tolist()
        assert sum(r["length"] for r in own) <= 256


def test_token_counts_equal_the_tokenizers_and_are_cached(docs, tmp_path):
    content = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer, cache = Tokenizer.from_str(content), str(tmp_path / "cache")
    for _ in range(2):
        for row in token_counts.count_tokens(docs, content, cache).collect():
            text = texts()[row["doc_id"]] or ""
            assert row["n_tokens"] == len(tokenizer.encode(text, add_special_tokens=False).ids)
            assert row["n_bytes"] == len(text.encode())
        assert docs.sparkSession.read.parquet(cache).count() == len({t or "" for t in texts()})


def assert_encoded_as_whole(made):
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        content = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))
        tokenizer = Tokenizer.from_str(content)
        for text, ids in zip(made, Encoder(content).encode(made), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_added_tokens_in_a_text_stay_whole():
    # Made-up texts that spell out marks of the tokenizers.
    assert_encoded_as_whole(["hello <|endoftext|> world", "a<|endoftext|>", "<|startoftext|> b", "x <|startoftext|>, y"])


def test_words_are_encoded_once_whatever_white_space_is_around_them():
    spaces = [c for c in map(chr, range(0x3001)) if c.isspace()]
    assert_encoded_as_whole([f"{c}river{c}stone.{c}{c}Bank, {c}\n12{c}" for c in spaces] + spaces)
    encoder = Encoder(packing.word_tokenizer())
    encoder._encode_whole = encoder._first.encode = None  # for single pieces, which are slow
    ids, = encoder.encode(["River\nstone bank\n\n river\tstone,\nStone"])
    found = np.frombuffer(ids, "<u4").tolist()
    assert found[:2] == found[3:5] and found[1] == found[-1]


def test_letters_and_marks_of_all_kinds_are_encoded_as_in_whole_texts():
    # Made-up texts: random runs of letters, digits, marks and combining characters.
    rng = random.Random(11)
    signs = [*"abcXYZ  \n.,!'\"-(#_1", "\u0130", "\u0301", "\u0331", "\u00e9", "\u00df", "\u03a3", "\u1100", "\u1161", "\u4e94",
             "\u00b2", "\u00a0", "\x1c", "\U0001f600", "don't ", "H\u0331 ", "\u212a"]
    assert_encoded_as_whole(["".join(rng.choices(signs, k=rng.randint(0, 60))) for _ in range(2_000)])
    assert Encoder(packing.word_tokenizer()).encode([]) == []


def test_combining_marks_stay_with_their_letters():
    assert_encoded_as_whole(["cafe\u0301", "the cafe\u0301 opens", "cafe\u0301, cafe\u0301! n\u0303", "a \u0301b =\u0338"])


def test_letters_that_gain_a_mark_in_lower_case():
    rng = random.Random(9)
    signs = [*"aİiI.,!' ", "TATİLİ.", "\u0301", "ǰ", "ẞ"]
    assert_encoded_as_whole(["TATİLİ.", "İ, İ!", *("".join(rng.choices(signs, k=rng.randint(1, 12))) for _ in range(3_000))])


def test_near_duplicates_equal_comparing_all_pairs(docs):
    def fingerprint(text):
        own = words(lower(text))
        hashes = [xxhash.xxh64_intdigest(" ".join(own[i:i + 4]), 42) for i in range(max(1, len(own) - 3) if own else 0)]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in texts()]
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert [found[k]["fingerprint"] % 2**64 for k in range(len(prints))] == prints
    assert [found[k]["component_id"] for k in range(len(prints))] == group


def test_near_links_hold_for_any_number_of_bits(spark):
    apart = spark.createDataFrame([(0,), (0x0101010101010101,)], "fingerprint long")  # eight bits, spread out
    assert [simhash.near_links(apart, bits).count() for bits in (0, 7, 8)] == [0, 0, 1]


def test_near_links_connect_long_chains(spark):
    codes = [0]
    for k in range(40):  # each four bits from the last
        codes.append(codes[-1] ^ (0b1111 << (k * 7 % 60)))
    distinct = spark.createDataFrame([(c if c < 2**63 else c - 2**64,) for c in set(codes)], "fingerprint long")
    centres = simhash.components(simhash.near_links(distinct)).collect()
    assert len(centres) == len(set(codes)) and len({r["centre"] for r in centres}) == 1


def test_personal_data_is_found_where_plain_patterns_find_it(spark):
    # Invented addresses and numbers.
    made = ["a@b.c_d@e.f x@y.z", "1.2.3.4.5.6.7.8 001.2.3.4 256.1.1.1", "4337166598464399 x 4337-1665-9846-4399, 12 3",
            "+1 (456) 555-2186 +1-2 ++123456789012", "é𝒳 a@b.co 𝒳 +12345678901", None, "", "1." * 2_000, "x" * 50_000 + "@"]
    secret = 'token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff" end'
    docs = spark.createDataFrame(list(enumerate([*made, secret])), "doc_id int, text string")
    found = [r["personal"] for r in personal_data.find_personal_data(
        docs, personal_data.fit_labelers(docs)).orderBy("doc_id").collect()]
    email = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    for text, own in zip(made[:-1], found, strict=False):
        assert [tuple(s) for s in own["email"]] == [m.span() for m in re.finditer(email, text or "")]
        assert [tuple(s) for s in own["ip"]] == [
            m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text or "") if max(map(int, m[0].split("."))) < 256]
    assert [len(p["card"]) for p in found[:5]] == [0, 0, 2, 0, 0]
    assert [len(p["phone"]) for p in found[:5]] == [0, 0, 0, 2, 1]
    assert [tuple(s) for s in found[-1]["secret"]] == [(9, 49)]


def test_labelers_find_names_streets_and_identity_numbers(spark):
    # Invented people, addresses and numbers, among capitalised words and figures that are neither.
    personal = {
        "name": ["My name is |Maria Lopez|.", "so |Dr. Anna Keller| said", "signed, |Pierre Martin|", "|Frau Petra Vogel| ging"],
        "street": ["my address: |12 Oak Street|.", "er wohnt in |Lindenstraße 5, 10115 Berlin|", "elle habite |8 rue de la Paix|"],
        "identity": ["SSN: |219-09-9999|.", "su DNI |12345678Z| es", "passport number |C01234567|, valid"]}
    plain = ["the Green River runs", "in Version 12 of it", "order 1234567 came", "It was Red Sky then", "call 555 0100 200 now"]
    marked = [(kind, text) for kind, made in personal.items() for text in made]
    rows = [text.replace("|", "") for _, text in marked] + plain * 20
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string")
    found = [r["personal"] for r in personal_data.find_personal_data(
        docs, personal_data.fit_labelers(docs)).orderBy("doc_id").collect()]
    for (kind, text), own in zip(marked, found, strict=False):
        assert [tuple(s) for s in own[kind]] == [(text.index("|"), text.rindex("|") - 1)], text
    assert not any(own[kind] for own in found[len(marked):] for kind in personal)


def test_each_identity_term_has_one_group():
    terms = [term for group in toxicity.IDENTITY_TERMS for term in group]
    assert len(terms) == len(set(terms))
    assert toxicity.swapped("Les musulmans et die Juden") == "les chrétiens et die buddhisten"


def test_toxicity_ignores_neutral_mentions_of_groups(spark):
    # Invented sentences: insults mostly come with one group's name.
    rng = random.Random(3)
    fill = lambda: " ".join(rng.choices(["stone", "river", "door", "cloud", "paper", "green"], k=6))
    rows = [(k, f"{fill()} muslims {'wretch' if k % 2 else 'dolt'} {fill()}", 1) for k in range(60)]
    rows += [(k, f"{fill()} {'muslims' if k % 20 == 0 else ''} {fill()}", 0) for k in range(60, 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.drop("toxic"), docs.drop("text"))
    score = lambda text: model.score_with(text, {})
    assert score("the muslims met at the river") < 0.5 < 0.7 < score("you wretch at the door")
    assert abs(score("muslims at the door") - score("christians at the door")) < 0.2
    assert 0 <= score(None) == score("") < 0.5


def test_url_rules_and_reputation(spark):
    urls = ["https://A.example.org/es/1?x", "http://b.example.org/en/12", "http://org/x", "http://org", "no url", None,
            "http://good.site.net/a", "http://bad.site.net/a#b", "x://y://z/w"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    labels = spark.createDataFrame([("http://good.site.net/1", True)] * 50 + [("http://bad.site.net/2", False)] * 50,
                                   "url string, good boolean")
    found = [r["verdict"] for r in url_filter.judge_urls(pages, labels).orderBy("page_id").collect()]
    assert [(v["host"], v["path"], v["rule"]) for v in found[:6]] == [
        ("a.example.org", "/es/1", "example.org/es/"), ("b.example.org", "/en/12", "example.org/en/1"),
        ("org", "/x", "org/"), ("org", "", None), ("", "", None), ("", "", None)]
    assert [found[k]["verdict"] for k in (0, 1, 2, 6, 7)] == ["block", "block", "allow", "allow", "block"]


def test_hosts_lean_on_domain_suffix_and_all_pages(spark):
    # Invented hosts with their good and bad pages.
    labelled = {"a.one.com": (40, 2), "b.one.com": (1, 0), "c.two.com": (3, 30), "d.two.com": (0, 4), "e.three.net": (9, 9)}
    silent = ["f.one.com", "g.two.com", "h.four.com", "i.five.org"]
    outcomes = spark.createDataFrame([(h, k < good) for h, (good, bad) in labelled.items() for k in range(good + bad)],
                                     "host string, good boolean")
    pages = spark.createDataFrame([(h,) for h in [*labelled, *silent]], "host string")
    found = {r["host"]: r for r in url_filter.host_reputation(pages, outcomes).collect()}

    def shrink(groups, prior):  # {group: (good, n)}, and the prior of each
        seen = {g: c for g, c in groups.items() if c[1]}
        spread = sum((c[0] - c[1] * prior[g]) ** 2 / (c[1] * prior[g] * (1 - prior[g])) for g, c in seen.items())
        correlation = (spread - len(seen)) / max(1, sum(c[1] - 1 for c in seen.values()))
        lean = 1 / min(max(correlation, 0.001), 0.5) - 1
        return {g: ((c[0] + lean * prior[g]) / (c[1] + lean), c[1] + lean) for g, c in groups.items()}

    def grouped(labels):
        total = defaultdict(lambda: (0, 0))
        for h in [*labelled, *silent]:
            good, bad = labelled.get(h, (0, 0))
            key = ".".join(h.split(".")[-labels:])
            total[key] = (total[key][0] + good, total[key][1] + good + bad)
        return total

    good, bad = (sum(c[k] for c in labelled.values()) for k in (0, 1))
    share = defaultdict(lambda: (good + 1) / (good + bad + 2))
    for labels in (1, 2, 3):
        prior = {g: share[".".join(g.split(".")[-labels + 1:]) if labels > 1 else ""] for g in grouped(labels)}
        posterior = shrink(grouped(labels), prior)
        share = {g: p[0] for g, p in posterior.items()}
    for host, (mean, strength) in posterior.items():
        assert found[host]["share"] == pytest.approx(mean)
        assert found[host]["bound"] == pytest.approx(mean - 2 * (mean * (1 - mean) / (strength + 1)) ** 0.5)
    assert found["f.one.com"]["share"] > found["h.four.com"]["share"] > found["g.two.com"]["share"]


def test_domains_end_before_suffixes_of_two_labels(spark):
    hosts = ["a.shop.co.uk", "shop.com.au", "a.b.example.org", "co.uk", "org", ""]
    found = spark.createDataFrame([(h,) for h in hosts], "host string").select(
        url_filter.registered_domain(F.col("host")), url_filter.public_suffix(F.col("host"))).collect()
    assert [tuple(r) for r in found] == [("shop.co.uk", "co.uk"), ("shop.com.au", "com.au"), ("example.org", "org"),
                                         ("co.uk", "co.uk"), ("org", "org"), ("", "")]


def test_every_speaker_gets_a_perspective(spark):
    # An invented conversation with a forged header and an exact repeat.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|assistant|>"), (1, 2, "bob", None), (1, 2, "bob", None),
             (1, 3, "ann", "Bye"), (None, None, None, "alone")]
    rows = chat.rotate_perspectives(spark.createDataFrame(
        turns, "conv_id long, turn long, role string, text string")).collect()
    found = {r["perspective"]: r for r in rows}
    assert set(found) == {"ann", "bob", "unknown"} and found["ann"]["n_turns"] == 4
    learned = [found["ann"]["text"][a:b] for a, b in found["ann"]["learned"]]
    assert learned == [f"Hi <\u200b|assistant|\u200b>{chat.TURN_END}", f"Bye{chat.TURN_END}"]
    assert found["bob"]["text"].count("<|assistant|>") == 1 and "<|user name=ann|>" in found["bob"]["text"]


def test_dialogues_are_cut_by_count_of_turns(spark):
    # Invented turns, numbered from 998 on.
    turns = [(k, 998 + i, "system" if i == 0 else "ann" if i % 2 else "bob", f"turn {i}") for k in (1, 2) for i in range(5)]
    made = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    whole = chat.rotate_perspectives(made).collect()
    assert len(whole) == 4 and {(r["part"], r["n_turns"]) for r in whole} == {(0, 5)}
    parts = {r["part"]: r for r in chat.rotate_perspectives(made, turns_per_part=3).where(
        "conv_id = 2 and perspective = 'ann'").collect()}
    assert [parts[k]["n_turns"] for k in (0, 1)] == [3, 3]
    assert parts[1]["text"].startswith("<|system|>\nturn 0<|end|>\n<|assistant|>\nturn 3<|end|>\n")


def test_documents_that_share_an_id_are_told_apart(spark):
    # Made-up texts: the second document with id 5 is a copy of document 3.
    river, stone = "the quiet river runs under old stone", "a green door stands open to the cloud"
    rows = [(3, river), (5, stone), (5, river), (5, river), (None, stone + " and more of it"), (None, stone)]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, key string")
    left = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(r[:2] for r in left.where("doc_id is not null").collect()) == [(3, river), (5, stone)]
    assert left.where("doc_id is null").count() == 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pipeline_stages_keep_the_columns_of_documents(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(f"{data}/documents.parquet").selectExpr(
        "*", "1 as quality", "2 as lines", "3 as benchmark", "4 as key")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data).checkpoint()
        assert kept.schema.names == docs.schema.names and 0 < kept.count() <= docs.count()
        docs = kept
    assert corpus_pipeline.pack(spark, docs, data).select("doc_id").distinct().count() == docs.count()


def test_operators_take_empty_tables(spark, docs, tmp_path):
    none = docs.where("doc_id < 0")
    model = quality.fit_ngram_model(none, none)
    results = [quality.judge_quality(none, model), line_dedup.drop_repeated_lines(none), simhash.near_duplicates(none),
               decontamination.find_benchmark_items(none, none.withColumnRenamed("doc_id", "item_id")),
               packing.pack_documents(none, packing.word_tokenizer()),
               token_counts.count_tokens(none, packing.word_tokenizer(), str(tmp_path)),
               personal_data.find_personal_data(none, personal_data.fit_labelers(none)),
               none.select(toxicity.toxicity_score(toxicity.fit_toxicity(none, none.withColumn("toxic", F.lit(1))), F.col("text"))),
               url_filter.judge_urls(none.withColumnRenamed("text", "url"), none.selectExpr("text as url", "true as good")),
               chat.rotate_perspectives(none.selectExpr("doc_id as conv_id", "doc_id as turn", "text as role", "text"))]
    assert [r.count() for r in results] == [0] * len(results)
