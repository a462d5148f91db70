"""Jobs that turn a corpus of documents into training data for language models.

They cover filtering (`quality_rules`, `quality_ranking`, `toxicity`, `near_duplicates`, `minhash`),
dataset assembly (`mixing`, `packing`, `sharding`), storage (`token_files`, `web_archive`) and
analysis (`search`, `alignment`, `collocations`). Each module provides DataFrame operators and one
job that applies them to the tables in a data directory:

    documents   doc_id, text, lang, source and any extra columns
    labels      doc_id, quality and toxic (0 or 1), for a subset of the documents
    pages       page_id, url, html
    embeddings  vec_id, embedding

Unless a job documents otherwise, a word is a run of characters other than ASCII whitespace.
"""

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
