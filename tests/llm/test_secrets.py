"""The secret scan against plain matching of every rule on every text; all credentials here are made up for the tests."""

import random
import re

from tallyscope.llm.secrets import RULES, Rule, find_secrets, mask_secrets, trigram_query


def invented_texts():
    draw = random.Random(3)
    hexadecimal = lambda n: "".join(draw.choice("0123456789abcdef") for _ in range(n))
    parts = [
        'token = "' + hexadecimal(40) + '"', "API_KEY:abcdefghijkl", "apikey='short'", "Secret : token=abcdefghijklmnop", "token: secret : longenough123",
        "AKIA" + "Q7" * 8, "AKIAQ7", "toKen=abcdefghijklmno", hexadecimal(15), hexadecimal(16), "-----BEGIN RSA PRIVATE KEY-----",
        "ghp_" + "a1B2" * 9, "xoxb-1234567890-ab", "pass word = abcdefghijklmn", "ééé", "plain words", "\n", "p", "as", "s",
    ]
    return [" ".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(300)] + [None, "", "x", "to", "tok"]


def plain(text):
    found = []
    for number, rule in enumerate(RULES):
        pattern = "[0-9a-f]+" if rule.kind == "hex" else rule.pattern
        least = 16 if rule.kind == "hex" else rule.least
        for m in re.finditer(pattern, text or ""):
            if len(m[rule.group]) >= least:
                found.append((m.start(), number, m.end()))
    return [(RULES[n].kind, s, e) for s, n, e in sorted(found)]


def test_finds_what_plain_matching_finds(spark):
    texts = invented_texts()
    documents = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id bigint, text string, secrets int")
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in find_secrets(documents, ["doc_id"]).collect()}
    assert found == {k: plain(t) for k, t in enumerate(texts)}
    clean = {r.doc_id: r for r in mask_secrets(documents).collect()}
    for k, text in enumerate(texts):
        assert clean[k].secrets == 1
        for kind, start, end in found[k]:
            assert text[start:end] not in clean[k].text
        assert clean[k].text == text or found[k]
    assert find_secrets(documents.limit(0), ["doc_id"]).collect() == []


def test_trigram_expressions():
    assert trigram_query("[0-9a-f]+") is True
    assert trigram_query("AKIA[A-Z0-9]+") == ("and", ["aki", "kia"])
    assert trigram_query("(abc|xyz.*)+") == ("or", ["abc", "xyz"])
    assert trigram_query("ab?c") is True
    assert trigram_query("(?:abc)?x") is True


def test_private_keys_are_masked_whole(spark):
    draw = random.Random(5)
    lines = ["".join(draw.choices("ABCDEFGHabcdefgh0123456789+/", k=64)) for _ in range(9)] + ["q8Zr+w=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    fields = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00AA", ""]
    pgp = ["-----BEGIN PGP PRIVATE KEY BLOCK-----", "Version: 1", "", *lines, "=aB3d", "-----END PGP PRIVATE KEY BLOCK-----"]
    keys = [
        "\n".join([begin, *lines, end]), "\r\n".join([begin, *fields, *lines, end]), "\\n".join([begin, *lines, end]), " ".join([begin, *lines, end]),
        "\n".join("    > " + line for line in [begin, *lines, end]).lstrip(" >"), "\n".join(pgp),
        "\n".join([begin, *lines]), "\r\n".join([begin, *fields, *lines]), "\\n".join([begin, *lines]), "\n".join(pgp[:-1]), "\n    ".join([begin, *lines]),
        "\n".join([begin, "c2hvcnQ", "a2V5"]), " ".join([begin, *fields[:2], *lines[:9]]),
    ]
    texts = [f"Before.\n{key}\n\nAfter it, more text." for key in keys] + [f"{keys[6]}\n{keys[0]}\nBoth.", keys[6], f"A heading is {begin} and no more."]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    clean = [r.text for r in mask_secrets(documents).orderBy("doc_id").collect()]
    assert clean == ["Before.\n[secret]\n\nAfter it, more text."] * len(keys) + ["[secret]\n[secret]\nBoth.", "[secret]", "A heading is [secret] and no more."]


def test_rules_with_letters_beyond_ascii(spark):
    # The keys are made up for this test.
    documents = spark.createDataFrame([(1, "voici la clé-1234"), (2, "passwörter: 5678"), (3, "cle-1234")], "doc_id bigint, text string")
    rules = (Rule("clé", r"clé-[0-9]{4}"), Rule("wörter", r"passwörter: [0-9]{4}"))
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in find_secrets(documents, ["doc_id"], rules).collect()}
    assert found == {1: [("clé", 9, 17)], 2: [("wörter", 0, 16)], 3: []}
