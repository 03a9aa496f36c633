"""The corpus jobs against plain Python over the documents, pages and labels tables."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from sidecar_lake.llm import jobs
from sidecar_lake.llm.frames import read_table
from sidecar_lake.llm.passage_dedup import remove_repeated_passages
from sidecar_lake.llm.secret_scan import KINDS

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def documents(spark, tables_dir):
    return read_table(spark, tables_dir, "documents").collect()


def _order(rows):
    return sorted(rows, key=repr)


def test_shards_hold_every_document_once(spark, tables_dir, documents):
    rows = jobs.shard_documents(spark, tables_dir).collect()
    expected = [(d.doc_id, len((d.text or "").encode()) + 1, zlib.crc32((d.text or "").encode())) for d in documents]
    assert _order((r.doc_id, r["size"], r.text_crc32) for r in rows) == _order(expected)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    sizes = [len(slots[s]) for s in range(jobs.SHARDS)]
    assert max(sizes) - min(sizes) <= 1


def test_toxicity_finds_held_out_documents(spark, tables_dir, documents):
    rows = jobs.document_toxicity(spark, tables_dir)
    assert rows.count() == len(documents)
    labels = read_table(spark, tables_dir, "labels").where("toxic IS NOT NULL")
    scored = rows.where("held_out").join(labels, "doc_id").select("score", "toxic").collect()
    assert all(0 <= r.score <= 1 for r in scored)
    pairs = [(a.score > b.score) + (a.score == b.score) / 2 for a in scored if a.toxic for b in scored if not b.toxic]
    assert sum(pairs) / len(pairs) > 0.7  # a few hundred examples only


def _shingles(text: str | None) -> frozenset[tuple[str, ...]]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORDS.findall(lowered)
    return frozenset(zip(words, words[1:], strict=False)) if len(words) > 1 else frozenset([tuple(words)] if words else [])


def test_near_duplicate_groups(spark, tables_dir, documents):
    sets = [_shingles(d.text) for d in documents]
    having = defaultdict(list)
    for i, own in enumerate(sets):
        for shingle in own:
            having[shingle].append(i)
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, own in enumerate(sets):
        shared = Counter(j for shingle in own for j in having[shingle] if j < i)
        for j, n in shared.items():
            if 100 * n >= 80 * (len(own) + len(sets[j]) - n):
                root[max(find(i), find(j))] = min(find(i), find(j))
    ids = defaultdict(list)
    for i, d in enumerate(documents):
        ids[find(i)].append(d.doc_id)
    smallest = {r: min((x for x in own if x is not None), default=None) for r, own in ids.items()}
    expected = [(d.doc_id, len(sets[i]), smallest[find(i)], d.doc_id == smallest[find(i)]) for i, d in enumerate(documents)]
    assert _order(tuple(r) for r in jobs.near_duplicate_groups(spark, tables_dir).collect()) == _order(expected)


def test_url_verdicts(spark, tables_dir):
    def expected(url: str | None) -> tuple[str, str, str | None]:
        _, found, rest = (url or "").partition("://")
        if not found:
            return "", "", None
        host = re.split(r"[/?#]", rest)[0]
        path = re.split(r"[?#]", rest[len(host) :])[0]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
        fits = []
        for _, rule in jobs.URL_RULES:
            domain, _, start = rule.partition("/")
            if (host == domain or host.endswith("." + domain)) and path.startswith("/" + start):
                fits.append(rule)
        return host, path, max(fits, key=len, default=None)

    urls = read_table(spark, tables_dir, "pages").select("page_id", "url").collect()
    rows = jobs.page_url_verdicts(spark, tables_dir).collect()
    assert _order((r.page_id, r.host, r.path, r.rule) for r in rows) == _order((p.page_id, *expected(p.url)) for p in urls)
    decisions = {rule: verdict for verdict, rule in jobs.URL_RULES}
    assert all(r.verdict in ("allow", "block") and r.verdict == decisions.get(r.rule, r.verdict) for r in rows)


def test_packed_pieces_cover_all_tokens(spark, tables_dir, documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = tokenizer.encode_batch([d.text or "" for d in documents], add_special_tokens=False)
    rows = jobs.packed_pieces(spark, tables_dir).collect()
    expected = []
    for d, tokens in zip(documents, encoded, strict=True):
        ids = [*tokens.ids, 0]
        for start in range(0, len(ids), 1024):
            piece = ids[start : start + 1024]
            checksum = zlib.crc32(b"".join(i.to_bytes(4, "little") for i in piece))
            expected.append((d.doc_id, start, len(piece), checksum, len(ids)))
    assert _order(tuple(r)[:5] for r in rows) == _order(expected)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [at for at, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 1024
    tokens = sum(r.length for r in rows)
    assert len(sequences) <= 1.02 * tokens / 1024 + 1


def test_mix_reaches_its_targets(spark, tables_dir, documents):
    rows = jobs.source_mix(spark, tables_dir).collect()
    assert _order((r.doc_id, r["size"]) for r in rows) == _order((d.doc_id, len(WORDS.findall(d.text or ""))) for d in documents)
    assert all(r.taken % max(r["size"], 1) == 0 and r.taken <= 3 * r["size"] for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[r.target, r.source_size] += r.taken
        target[r.target, r.source_size] = r.target
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in rows))
    for source, words in taken.items():
        assert abs(words - target[source]) <= 0.02 * target[source] + 20
    assert _order(map(tuple, rows)) == _order(map(tuple, jobs.source_mix(spark, tables_dir).collect()))


def test_secrets_match_the_patterns(spark, tables_dir, documents):
    assign = re.compile(r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    expected = []
    for d in documents:
        text = d.text or ""
        spans = [(m.start(), m.end(), "assign") for m in assign.finditer(text) if len(m[2]) >= 6]
        spans += [(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        spans.sort(key=lambda s: (s[0], KINDS.index(s[2])))
        counts = Counter(kind for *_, kind in spans)
        joined = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        expected.append((d.doc_id, counts["assign"], counts["access"], counts["hex"], sha256(joined.encode()).hexdigest()))
    assert sum(e[1] for e in expected)
    assert _order(tuple(r)[:5] for r in jobs.document_secrets(spark, tables_dir).collect()) == _order(expected)


def test_exact_duplicate_groups(spark, tables_dir, documents):
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", d.text or "") for d in documents]
    groups = defaultdict(list)
    for d, text in zip(documents, texts, strict=True):
        groups[text].append(d.doc_id)
    first = {text: min((i for i in ids if i is not None), default=None) for text, ids in groups.items()}
    expected = [(d.doc_id, first[t], len(groups[t]), sha256(t.encode()).hexdigest()) for d, t in zip(documents, texts, strict=True)]
    rows = jobs.exact_duplicate_groups(spark, tables_dir).collect()
    assert _order((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == _order(expected)
    kept = [r for r in rows if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)


def _repeated_words(documents, size: int) -> list[set[int]]:
    """Per document the words in windows of ``size`` that an earlier document, or the text before them, has too."""
    seen, repeated = set(), [set() for _ in documents]
    for _, _, i in sorted((d.doc_id is None, d.doc_id or 0, i) for i, d in enumerate(documents)):
        words = (documents[i].text or "").lower().split()
        for j in range(len(words) - size + 1):
            window = hash(tuple(words[j : j + size]))
            if window in seen:
                repeated[i].update(range(j, j + size))
            seen.add(window)
    return repeated


def test_repeated_passages_are_removed_once_known(spark, tables_dir, documents):
    removed = defaultdict(list)
    for r in jobs.documents_without_repeats(spark, tables_dir).collect():
        removed[r.doc_id].append(r.removed)
    assert sum(map(len, removed.values())) == len(documents)
    found = wanted = known = gone = 0
    for d, long, short in zip(documents, _repeated_words(documents, 50), _repeated_words(documents, 4), strict=True):
        if len(removed[d.doc_id]) > 1:
            continue  # repeated ids
        spans = removed[d.doc_id][0]
        out = {i for i, m in enumerate(re.finditer(r"\S+", d.text or "")) if any(s.start <= m.start() and m.end() <= s.end for s in spans)}
        wanted, found = wanted + len(long), found + len(long & out)
        gone, known = gone + len(out), known + len(out & short)
    # Texts that only repeat one word hold windows within windows, which count as wanted here.
    assert found >= 0.8 * wanted > 0 and known >= 0.97 * gone


def test_passages_inside_lines_are_found(spark):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    passage = f"{words('a', 20)}. {words('b', 15)}! {words('c', 25)}"
    short = "this line of twelve words stands at the end of many texts"
    texts = [
        f"One begins here and {passage} and goes on. {short}",
        f"Another text says: {passage.upper()} but ends otherwise.\n{short}",
        f"{short}\nNothing else is shared.",
        f"Twice. {words('d', 60)}. Then again. {words('d', 60)}. End.",
        None,
    ]
    rows = remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    left = {r.doc_id: r.text for r in rows}
    assert left == {
        0: texts[0],
        1: f"Another text says:  but ends otherwise.\n{short}",
        2: texts[2],
        3: f"Twice. {words('d', 60)}. Then again. End.",
        4: None,
    }
    for r in rows:
        assert r.text is None or len(r.text) + sum(s.end - s.start for s in r.removed) == len(texts[r.doc_id])


def test_repeated_short_lines_and_unspaced_lines_are_removed(spark):
    verse = "\n".join(f"the {n} green bottle\nhangs on the wall" for n in range(10))
    chinese = "春天的早晨我们沿着河边慢慢走到学校去上课。" * 6
    texts = [f"First\n{verse}\nend", f"A second title\n{verse}\nbye", f"{chinese}\none", f"two\n{chinese}", "so\n" * 20]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r.doc_id: r.text for r in remove_repeated_passages(docs).collect()}
    assert left == {0: texts[0], 1: "A second title\nbye", 2: texts[2][: texts[2].index("。") + 1] + "\none", 3: "two\n", 4: texts[4]}


def test_text_counts(spark, tables_dir, documents):
    expected = []
    for d in documents:
        text = d.text or ""
        words = WORDS.findall(text)
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
        expected.append((d.doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), len(words) < 20 or 100 * len(covered) > 30 * len(words)))
    rows = jobs.document_quality(spark, tables_dir)
    got = rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert _order(tuple(r) for r in got.collect()) == _order(expected)
    assert rows.where("base_failed AND kept").isEmpty()
    good = rows.join(read_table(spark, tables_dir, "labels").where("quality = 1"), "doc_id")
    assert good.where("kept").count() >= 0.95 * good.count()
    assert rows.where(F.col("quality").isNull()).isEmpty()
