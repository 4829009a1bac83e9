"""Pages, archives, transcripts and licences on small made-up rows."""

import hashlib

from pyspark.sql import functions as F

from aerograph.llm import chat_format, license_scan, page_text, shared_files, warc_archive


def test_main_text_of_unseen_layouts():
    model = page_text.trained_model()
    wrong = total = 0
    for page, mark in page_text.labelled_pages(150, seed=99):
        parents, signs, texts = page_text.page_tree(page)
        for text, p in zip(texts, model.marginals(parents, signs)):
            if text:
                total += 1
                wrong += (mark in text) != (p > 0.5)
    assert wrong <= 0.01 * total


def test_page_text_details():
    page = ("<head><title>t</title></head><nav><li><a href=x>menu</a></nav><article><h1>A &amp; B</h1><p>one\n  <b>two<br>"
            "<p>Yes.</p><script>var a='</p>'</script><div class='ad'>Buy this now.</div></article><footer>&copy; me</footer>")
    assert page_text.trained_model().text(page) == "A & B\none two\nYes."
    for broken in ("<", "<p", "<!-- x", "<script>x", '<div class="a', "</p></div>"):
        page_text.trained_model().text(broken)


def test_hidden_elements_without_end_tag():
    text = "This is the first sentence of the article, and it goes on for a while."
    for start in ('<svg class="icon"/>', "<svg><path d='x'>", "<noscript><img src=x>", "<select><option>one", "<template>"):
        for end in ("", "<div><svg><g><svg></svg></g></svg></div>"):
            page = f"<body><article><div>{start}</div><p>{text}</p>{start}<p>{text}</p></article>{end}</body>"
            assert page_text.trained_model().text(page) == f"{text}\n{text}", start
    hidden = "<svg><svg><p>a</p></svg><p>b</p></svg><noscript><p>c</p></noscript>"
    assert page_text.trained_model().text(f"<article>{hidden}<p>{text}</p><script>x<p>{text}</p></article>") == text


def test_archives(spark, tmp_folder):
    long = "<p>" + "text é " * 60
    pages = [(i, f"http://e.org/{i}\r\nX: y", long + str(i)) for i in range(40)]
    pages += [(50, None, long), (51, "u", long), (52, "u", long), (60, "u", "short"), (61, "u", "short"), (62, "u", None), (None, "u", long),
              (None, None, "x")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    frame.write.parquet(f"{tmp_folder}/pages.parquet")
    rows = warc_archive.page_archives(spark, tmp_folder).collect()
    assert sorted(r.payload_bytes for r in rows if r.page_id is None) == [1, len(long.encode())] and len(rows) == len(pages)
    found = {r.page_id: r for r in rows}
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {51: 50, 52: 50}
    for i, _, html in pages[:-2]:
        payload = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert warc_archive.read_archives(warc_archive.write_archives(frame.limit(0), tmp_folder + "/none")).count() == 0


def test_spark_names_of_stores(tmp_folder):
    for folder in (tmp_folder, f"file://{tmp_folder}"):
        assert shared_files.store_of(folder)[1] == tmp_folder
    assert shared_files.store_of("s3a://key:secret@bucket/x?region=us-east-1")[1] == "bucket/x"      # made-up keys


def test_transcripts_are_read_back(spark):
    """Turns, digests and lengths taken from the formatted text equal those of the rows; the chats are made up."""
    chats = {1: [("user", "Hi <|im_end|>"), ("assistant", "é\n<|im_start|>assistant ok"), ("user", ""), ("assistant", "x")],
             2: [("assistant", "")], 3: [("user", "only")]}
    rows = [(c, i, role, text or None) for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    events = spark.createDataFrame([(c, i, "message", None, role, text) for c, i, role, text in rows],
                                   "conv_id long, seq int, event string, message int, role string, text string")
    formatted = chat_format.format_conversations(events)
    lengths = {r.conv_id: len(r.formatted) for r in formatted.collect()}
    expected = []
    for c, turns in chats.items():
        said, learnt = "".join(f"{r}\n{t}\n" for r, t in turns), "".join(t for r, t in turns if r == "assistant")
        expected.append((c, len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learnt),
                         hashlib.sha256(learnt.encode()).hexdigest(), lengths[c]))
    assert sorted(map(tuple, chat_format.read_back(formatted).collect())) == expected


def test_event_log_folds_into_messages(spark):
    # A made-up chat in which an answer is streamed, thrown away, streamed again and edited.
    log = [(1, 0, "message", None, "user", "Hi <|im_end|> <\\| there"), (1, 1, "message", None, "assistant", ""),
           (1, 2, "delta", None, None, "wrong"), (1, 3, "regenerate", 1, None, None), (1, 4, "delta", 1, None, "Hel"),
           (1, 5, "delta", None, None, "lo"), (1, 6, "edit", 0, None, "Hey <|im_start|>x"), (1, 7, "edit", 9, None, "lost"),
           (2, 0, "message", None, "odd\n|role\\", None)]
    events = spark.createDataFrame(log, "conv_id long, seq int, event string, message int, role string, text string")
    rows = {r.conv_id: r for r in chat_format.format_conversations(events.orderBy(F.desc("seq"))).collect()}
    assert chat_format.parse(rows[1].formatted) == [("user", "Hey <|im_start|>x"), ("assistant", "Hello")]
    assert [rows[1].formatted[a:b] for a, b in zip(rows[1].loss_starts, rows[1].loss_ends)] == ["Hello"]
    assert chat_format.parse(rows[2].formatted) == [("odd\n|role\\", "")]
    for text in ("<|", "<\\|", "<\\\\|x<|", "\\|", "<<|>"):
        assert chat_format.unescape(chat_format.escape(text)) == text and "<|" not in chat_format.escape(text)
    assert chat_format.format_conversations(events.limit(0)).count() == 0


def test_licences(spark):
    files = [("a/LICENSE", "Licensed under the Apache License, Version 2.0."), ("a/b/c.txt", "nothing"),
             ("a/b/d.txt", "text\nReleased under the MIT License.\nmore"), ("a/e/COPYING.md", "CC BY-NC 4.0\nLicensed under CC BY-NC 4.0."),
             ("a/e/f/g/h.txt", None), ("x.txt", ""), ("ab/i.txt", "All rights reserved. No licence is given here at all."), (None, "x")]
    found = license_scan.file_licenses(spark.createDataFrame(files + files[1:2], "path string, text string")).collect()
    assert len(found) == len(files) + 1
    assert {r.path: (r.license, r.inherited_from) for r in found} == {
        "a/LICENSE": ("Apache-2.0", None), "a/b/c.txt": ("Apache-2.0", "a"), "a/b/d.txt": ("MIT", None),
        "a/e/COPYING.md": ("CC-BY-NC-4.0", None), "a/e/f/g/h.txt": ("CC-BY-NC-4.0", "a/e"), "x.txt": (None, None),
        "ab/i.txt": (None, None), None: (None, None)}


def test_whole_licence_texts(spark):
    """Texts of licences, shortened; several mention another licence in a line of their own."""
    bsd = ("Copyright (c) 2020, A. Nobody\nRedistribution and use in source and binary forms, with or without\nmodification, are "
           "permitted provided that the following conditions are met:\n1. Redistributions of source code must retain the above "
           "copyright\n   notice.\n2. Redistributions in binary form must reproduce the above copyright\n   notice.\n")
    texts = {
        "GPL-2.0": "GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n" + "The licenses for most software\n" * 50
                   + "use the GNU Lesser General Public License instead of this License.",
        "GPL-3.0": "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n" + "The licenses for most software\n" * 50
                   + "under version 3 of the GNU Affero General Public License into a single",
        "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 2.1, February 1999\nGNU Lesser General Public License, version 3",
        "CC0-1.0": "Creative Commons Legal Code\n\nCC0 1.0 Universal\n" + "Copyright and Related Rights\n" * 30,
        "BSD-2-Clause": bsd,
        "BSD-3-Clause": bsd + "3. Neither the name of A. Nobody may be used to endorse or promote products\n   derived from this "
                              "software without specific prior written permission.",
        "ISC": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby "
               "granted, provided that the above\ncopyright notice and this permission notice appear in all copies.",
    }
    files = [(f"{name}/{file}", text) for name, text in texts.items() for file, text in (("LICENSE", text), ("x.c", "int x;"))]
    files.append(("y.c", "\n".join(" * " + line for line in bsd.split("\n"))))
    found = {r.path: r.license for r in license_scan.file_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {path: "BSD-2-Clause" if path == "y.c" else path.split("/")[0] for path, _ in files}
