"""Operators that turn raw documents, web pages and conversations into language-model training data.

| Module | What it does |
| --- | --- |
| `html_text` | Extracts the main text of web pages |
| `quality` | Filters out documents that do not resemble a trusted corpus |
| `licenses` | Detects license notices and evaluates license expressions |
| `line_dedup` | Removes lines that are near-duplicates of an earlier line |
| `substring_dedup` | Removes long passages that duplicate an earlier passage |
| `simhash` | Clusters near-duplicate documents |
| `decontamination` | Detects documents that overlap with benchmark items |
| `bpe` | Encodes text to token IDs and decodes them |
| `chat` | Formats conversations and computes loss masks |
| `sharding` | Shuffles records into shards of equal length |

`queries` applies each operator to a data directory. The rest of the library does not depend on this
package.
"""
