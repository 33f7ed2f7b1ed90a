"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents (`doc_id`, `text` and
any further columns) and the job that applies it to a folder of tables:

  secrets.py        credentials found by patterns and by character statistics
  quality.py        quality rules in a cheapest-rejection-first cascade
  simhash.py        near-duplicate groups by SimHash bit distance
  licenses.py       licence notices and references by signature rules
  token_counts.py   token counts of a SentencePiece model
  contamination.py  benchmark passages found by latent semantic retrieval
  toxicity.py       toxicity scores of a sparse linear model
  languages.py      language by rank-order character n-gram profiles
  pieces.py         SentencePiece encoding by a table of prefixes, and decoding
  repeats.py        lines and sentences that repeat across documents
  privacy.py        personal data, and words that give it away
  divergence.py     how word use differs between sources
  conversations.py  repair of conversations' structure
"""
