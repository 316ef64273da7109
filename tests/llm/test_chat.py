"""Formatting and repair of conversations, all made up for the tests."""

import os
import random
import re
from hashlib import sha256
from itertools import product

from tokenizers import Tokenizer

from parkwing.llm import chat_format, chat_repair

SCHEMA = "conv_id long, turn long, role string, text string, tokens int"
# Texts that look like marks between turns, are empty, or hold characters of several tokens.
TEXTS = ["hi there", "", None, "  spaced \n\n", "</s>[INST] ok [/INST]", "<|end|><|turn|>assistant<|text|>", "<\\|end|> <\\\\|", "<<s>", "a<",
         "|b", "漢字 😀é", "<|endoftext|>", "[INST", "\\", "x" * 3000]


def made_up_rows():
    rng, rows = random.Random(1), []
    for conv in range(60):
        rows += [(conv, turn, rng.choice(["user", "assistant", "assistant", "system", None, "<|text|>"]), rng.choice(TEXTS), 1)
                 for turn in range(rng.randint(1, 9))]
    return rows + rows[:5] + [(3, None, "user", "no turn", 1)]


def expected(rows):
    out = {}
    for conv in {r[0] for r in rows}:
        turns = sorted((r[1:4] for r in rows if r[0] == conv), key=lambda r: [(x is not None, x) for x in r])
        turns = [(role or "", text or "") for _, role, text in turns]
        learned = "".join(text for role, text in turns if role == "assistant")
        out[conv] = (len(turns), sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(), len(learned),
                     sha256(learned.encode()).hexdigest())
    return out


def test_formatted_conversations_read_back(spark, monkeypatch):
    rows = made_up_rows()
    formatted = chat_format.format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5))
    got = {r.conv_id: tuple(r)[1:5] for r in chat_format.read_back(formatted).collect()}
    assert got == expected(rows)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.add_special_tokens([chat_format.TURN, chat_format.TEXT, chat_format.END])
    whole = {r.conv_id: r for r in formatted.collect()}
    for r in whole.values():
        assert r.tokens == library.encode(r.text).ids and library.decode(r.tokens, skip_special_tokens=False) == r.text
        assert not any(learn for token, learn in zip(r.tokens, r.loss) if token >= library.get_vocab_size(with_added_tokens=False))
    monkeypatch.setattr(chat_format, "PART_CHARS", 100)
    parts = chat_format.format_conversations(spark.createDataFrame(rows, SCHEMA))
    assert {r.conv_id: tuple(r)[1:5] for r in chat_format.read_back(parts).collect()} == got
    joined = {}
    for r in sorted(parts.collect(), key=lambda r: (r.conv_id, r.part)):
        joined[r.conv_id] = joined.get(r.conv_id, []) + r.tokens
    assert joined == {conv: r.tokens for conv, r in whole.items()}


def test_nothing_to_format_or_repair(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert chat_format.read_back(chat_format.format_conversations(empty)).count() == 0
    assert chat_repair.repair_conversations(empty).count() == 0


def every_repair(rows, faults):
    """Cost, letters and turns of each way to edit the rows, with up to two inserted turns between them."""
    inserts = [c for n in range(3) for c in product(("user", "assistant"), repeat=n)]
    for gaps in product(inserts, repeat=len(rows) + 1):
        for picks in product(("D", "K", "user", "assistant"), repeat=len(rows)):
            cost, audit, out = 2 * len(gaps[0]), "I" * len(gaps[0]), [(r, "") for r in gaps[0]]
            for (role, text), fault, pick, after in zip(rows, faults, picks, gaps[1:]):
                if pick == "D":
                    cost, audit = cost + 3, audit + "D"
                elif fault in ("blank", "duplicate"):
                    break
                else:
                    cost += (fault == "truncated") + 2 * (pick != "K")
                    audit += "K" if pick == "K" else "R"
                    out.append((role if pick == "K" else pick, text))
                cost, audit, out = cost + 2 * len(after), audit + "I" * len(after), out + [(r, "") for r in after]
            else:
                if re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in out)):
                    yield cost, audit, out


def test_cheapest_repair_of_short_conversations():
    rng = random.Random(2)
    for _ in range(60):
        rows = [(rng.choice(["user", "assistant", "system", " "]), rng.choice(["a.", "b?", "cut", " \n", "d! "])) for _ in range(rng.randint(0, 3))]
        faults = ["blank" if not text.strip() else "duplicate" if row in rows[:k] else "" if text.strip()[-1] in ".!?" else "truncated"
                  for k, row in enumerate(rows) for text in [row[1]]]
        got = chat_repair.repair([(k, *row) for k, row in enumerate(rows)])
        assert (got["cost"], got["audit"], [tuple(t.values()) for t in got["repaired"]]) == min(every_repair(rows, faults))
        assert [got[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]


def test_faults_of_conversations(spark):
    rows = [(1, 2, "user", "Hi.", 0), (1, 5, "assistant", "Hi.", 0), (1, 5, "assistant", "Hi.", 0), (1, None, None, None, 0), (2, None, "user", "so\x85", 0)]
    rows += [(3, t, "user" if t % 2 == 0 else "assistant", f"{t}.", 0) for t in range(3000)]
    got = {r.conv_id: r for r in chat_repair.repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert tuple(got[1])[1:8] == (2, 1, 1, 0, 2, 6, "DKKD")
    assert tuple(got[2])[1:8] == (0, 0, 0, 1, 0, 3, "D") and got[2].repaired == []
    assert tuple(got[3])[1:8] == (0, 0, 0, 0, 0, 0, "K" * 3000) and len(got[3].repaired) == 3000
