"""Near-duplicates, repeated passages, components and shards against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import xxhash

from churnlens.llm.components import connected_components
from churnlens.llm.shards import assign_shards
from churnlens.llm.simhash import fingerprint, linked_fingerprints, near_duplicates
from churnlens.llm.substrings import remove_repeats
from tests.llm.helpers import prose, table


def smallest_reachable(nodes: set, links: list[tuple]) -> dict:
    name = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            name[a] = name[b] = min(name[a], name[b])
    return name


def test_components_of_paths_stars_and_random_links(spark):
    rng = random.Random(2)
    path = [(i, i + 1) for i in rng.sample(range(40), 40)]
    links = path + [(100, i) for i in range(101, 130)] + [(rng.randint(200, 260), rng.randint(200, 260)) for _ in range(40)] + [(300, 300)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert {r["node"]: r["component"] for r in found} == smallest_reachable(linked, [x for x in links if x[0] != x[1]])
    assert len(found) == len(linked)


def test_fingerprint_bits_are_majorities():
    words = "The CAT sat on the mat the cat sat on".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint("The CAT\tsat on the mat\n the cat sat on ") == expected
    assert fingerprint("One two") == xxhash.xxh64_intdigest("one two", 42)
    assert fingerprint(" \n") == 0


def test_every_pair_within_four_bits_is_linked(spark):
    rng = random.Random(4)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for value in prints[:60]:
        for bits in range(1, 6):
            near = value
            for bit in rng.sample(range(64), bits):
                near ^= 1 << bit
            prints.append(near)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    found = linked_fingerprints(spark.createDataFrame([(p,) for p in signed], "print long")).collect()
    expected = {tuple(sorted(x)) for x in combinations({*signed}, 2) if ((x[0] ^ x[1]) & (1 << 64) - 1).bit_count() <= 4}
    assert {(r["a"], r["b"]) for r in found} == expected and len(found) == len(expected)


def test_near_copies_share_a_component(spark):
    text = prose(1, 400)
    rows = near_duplicates(table(spark, [prose(2, 400), text, text.upper(), text + " end", prose(3, 400), "", None])).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == {0: 0, 1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5}


def test_near_duplicates_pass_no_tables_through_the_driver(spark):
    rows = near_duplicates(table(spark, [prose(2, 400), prose(2, 400) + " end", prose(3, 400)]))
    rows.collect()
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_repeats_equal_a_plain_search(spark):
    rng = random.Random(6)
    passages = [prose(i, n) for i, n in enumerate((19, 20, 21, 45, 60))]
    texts = []
    for i in range(60):
        cut = rng.choice(passages).split()
        start = rng.randint(0, len(cut) // 3)
        texts.append(" ".join([prose(100 + i, rng.randint(0, 9)), *cut[start:], prose(200 + i, 3), rng.choice(passages)]))
    texts += [texts[7], "a " * 50, "a b " * 30]
    seen, expected = set(), {}
    for doc, text in enumerate(texts):
        words, covered = text.split(), set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            covered |= {*range(i, i + 20)} if window in seen else set()
            seen.add(window)
        expected[doc] = len(words), len(covered), " ".join(w for i, w in enumerate(words) if i not in covered)
    found = remove_repeats(table(spark, texts).repartition(5)).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in found} == expected


def test_repeated_rows_keep_one_text(spark):
    text, other = prose(1, 60), prose(2, 30)
    docs = table(spark, [(3, text), (3, text), (5, f"{other} {text}"), (5, f"{other} {text}"), (6, text)])
    for parts in (docs.coalesce(1), docs.repartition(5)):
        kept = sorted((r["doc_id"], r["kept"]) for r in remove_repeats(parts).collect())
        assert kept == [(3, text), (3, text), (5, other), (5, other), (6, "")]


def test_shards_are_level_and_keep_copies_together(spark):
    rng = random.Random(8)
    texts = [prose(i, rng.randint(1, 300)) for i in range(400)] + [prose(5, 200)] * 30
    rows = assign_shards(table(spark, texts), shards=5).collect()
    loads, slots, homes = dict.fromkeys(range(5), 0), {}, {}
    for row in rows:
        loads[row["shard"]] += row["size"]
        slots.setdefault(row["shard"], []).append(row["slot"])
        homes.setdefault(texts[row["doc_id"]], set()).add(row["shard"])
    assert len(rows) == len(texts)
    assert max(loads.values()) - min(loads.values()) < 0.01 * sum(loads.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(home) == 1 for home in homes.values())
