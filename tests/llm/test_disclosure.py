"""Personal data and telling words. All addresses, numbers and names are made up for the test."""

from pyspark.sql import functions as F

from quayside.llm import disclosure as di

TEXTS = {
    1: "mail a.b@c-d.org, x@y and é@é.de or q@w.e_r@t.zu now",
    2: "at 10.0.0.255 or 1.2.3.256, 1.2.3.4.5.6.7.8 and 001.02.3.4",
    3: "pay 4111 1111 1111 1111 not 4111-1111-1111-1112, 12345678901234567890",
    4: "call +1 (555) 010-9999. or +12 or +49.30.1234567-",
    5: None, 6: "", 7: "5" * 40000 + " @ " + "a@" * 5000,
}
SPANS = {
    1: [("email", 5, 16), ("email", 36, 41), ("email", 41, 48)],
    2: [("ip", 3, 13), ("ip", 28, 35), ("ip", 36, 43), ("ip", 48, 58)],
    3: [("card", 4, 23)],
    4: [("phone", 5, 22), ("phone", 34, 48)],
    5: [], 6: [], 7: [],
}


def test_patterns_and_their_places(spark):
    docs = spark.createDataFrame([(*d, "clash") for d in TEXTS.items()], "doc_id long, text string, spans string")
    got = {r["doc"]: sorted(tuple(s) for s in r["spans"]) for r in di.find_disclosures(docs).collect()}
    assert got == SPANS
    assert di.find_disclosures(docs.limit(0)).collect() == []


def test_words_that_occur_with_one_person_only(spark):
    rows = [(n, f"Write to Zebulon about boats at zeb@example.org today, number {n}.") for n in range(4)]
    rows += [(n, "Write about boats, today as well, to someone.") for n in range(10, 60)] + [(None, "Zebulon zeb@example.org"), (0, rows[0][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = di.find_disclosures(docs)
    assert found.count() == len(rows)
    terms = {r["doc"]: {rows[r["doc"]][1][s["start"] : s["end"]] for s in r["spans"] if s["kind"] == "term"} for r in found.where("doc < 4").collect()}
    assert all("Zebulon" in t and not t & {"Write", "about", "boats", "today"} for t in terms.values())
    clean = docs.join(found.where("doc = 1"), F.col("doc_id") == F.col("doc")).select(di.sanitise(F.col("text"), F.col("spans"))).first()[0]
    assert "[email]" in clean and "zeb@" not in clean and "Zebulon" not in clean and "about boats at" in clean


def test_a_rare_word_in_one_document_is_enough(spark):
    rows = [(1, "Please ask Quillfeather at quill@example.org about boats."), (2, "Ask Ottoline, otto@example.org, about boats."), (3, "Now Ottoline has moved: otto@example.org.")]
    rows += [(n, "Please ask someone about boats.") for n in range(10, 400)]
    found = di.find_disclosures(spark.createDataFrame(rows, "doc_id long, text string")).where("doc < 4").collect()
    terms = {r["doc"]: {rows[r["doc"] - 1][1][s["start"] : s["end"]] for s in r["spans"] if s["kind"] == "term"} for r in found}
    assert terms[1] == {"Quillfeather"} and terms[2] == {"Ottoline"} and "Ottoline" in terms[3]


def test_telling_words_are_found_whole_and_anywhere_in_the_text(spark):
    far = " and then someone went on about boats for a while," * 3
    rows = [
        (1, f"Quillfeather came.{far} mail quill@example.org, or QUILLFEATHER himself"),
        (2, f"Here quill@example.org is all there is.{far} said Quillfeather"),
        (3, "Ottolinesdottir " + "a " * 16 + "otto@example.org" + " b" * 18 + " Bartholomew"),
        (4, "Quillfeather without an address"),
    ]
    rows += [(n, f"Here mail is all there is, or himself, said someone.{far}") for n in range(10, 600)]
    found = di.find_disclosures(spark.createDataFrame(rows, "doc_id long, text string")).where("doc < 5").collect()
    terms = {r["doc"]: sorted(rows[r["doc"] - 1][1][s["start"] : s["end"]] for s in r["spans"] if s["kind"] == "term") for r in found}
    assert terms == {1: ["QUILLFEATHER", "Quillfeather"], 2: ["Quillfeather"], 3: ["Bartholomew", "Ottolinesdottir"], 4: []}
