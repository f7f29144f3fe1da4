"""Licence scan: notices in texts, and inheritance from the nearest directory."""

from probeflow.llm.licenses import BSD_ADS, BSD_START, BSD_THIRD, BSD_TWO, file_licenses, with_notice


def test_notices_and_inheritance(spark):
    mit = "/* Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated\n * documentation files"
    files = [
        ("LICENSE", "Apache License\nVersion 2.0, January 2004\n\nmore text"),
        ("a/b/LICENSE.txt", "Released under the MIT License."),
        ("a/b/COPYING", "nothing known"),
        ("a/b/c/x.py", "code\nThis work is licensed under CC BY-NC 4.0.\ncode"),
        ("a/b/c/y.py", None),
        ("a/z.py", ""),
        ("ab/LICENSE", "All rights reserved."),
        ("ab/" + "d/" * 50 + "w.py", "word " * 200_000),
        (None, "All rights reserved."),
        (None, mit[:20]),
    ]
    rows = file_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    found = {r.path: (r.license, r.origin) for r in rows if r.path}
    assert len(rows) == len(files)
    assert found["a/b/c/x.py"] == ("CC-BY-NC-4.0", "a/b/c/x.py")
    assert found["a/b/c/y.py"] == found["a/b/COPYING"] == ("MIT", "a/b/LICENSE.txt")
    assert found["a/z.py"] == ("Apache-2.0", "LICENSE")
    assert found["ab/" + "d/" * 50 + "w.py"] == ("Proprietary", "ab/LICENSE")
    assert sorted(str(r.license) for r in rows if not r.path) == ["None", "Proprietary"]
    assert file_licenses(spark.createDataFrame(files, "path string, text string").limit(0)).count() == 0


def test_notices_of_source_files_and_bsd_texts(spark):
    gnu = (
        "/*\n * Copyright (C) 2020 Jo\n *\n * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n"
        " * the Free Software Foundation, either version {} of the License, or\n * (at your option) any later version.\n *\n * This program is distributed in the hope that it will be useful\n */\nint x;"
    )
    bsd = f"Copyright (c) 2020, Jo\nAll rights reserved.\n\n{BSD_START}\n\n{BSD_TWO}"
    texts = {
        "# SPDX-License-Identifier: MIT\nimport os": "MIT",
        "<!-- SPDX-License-Identifier: Zlib-->": "Zlib",
        "// SPDX-License-Identifier: (GPL-2.0-or-later OR MIT)\nAll rights reserved.": "(GPL-2.0 OR MIT)",
        gnu.format(3): "GPL-3.0",
        gnu.format(2): "GPL-2.0",
        gnu.format("2.1").replace("General", "Lesser General").replace("program", "library"): "LGPL-2.1",
        bsd: "BSD-2-Clause",
        f"{bsd}\n\n{BSD_THIRD}": "BSD-3-Clause",
        f"{bsd}\n{BSD_THIRD}": "BSD-3-Clause",
        f"{bsd}\n\n{BSD_ADS}\n\n{BSD_THIRD}": "BSD-4-Clause",
        f"{bsd}\n{BSD_ADS}\n{BSD_THIRD}": "BSD-4-Clause",
        bsd.replace("met:\n\n", "met:\n"): "BSD-2-Clause",
        "All rights reserved.\nReleased under the MIT License.": "MIT",
        "All rights reserved.\ncode": "Proprietary",
    }
    rows = with_notice(spark.createDataFrame([(text,) for text in texts], "text string")).collect()
    assert {r.text: r.notice for r in rows} == texts
    assert all(0.8 <= r.similarity <= 1.000001 for r in rows)
