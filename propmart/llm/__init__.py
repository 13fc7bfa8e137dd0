"""Operators that prepare text for training language models.

They deduplicate documents and passages, filter documents and URLs, mix sources, pack tokens into
sequences and format conversations. Nothing else in the library depends on this package.

Unless documented otherwise, an operator takes a DataFrame with ``doc_id`` and ``text``, and:

* null text is treated as empty, and text is never truncated for performance;
* a word is a run of characters other than ASCII whitespace;
* rows are deduplicated by ``doc_id`` and rows with a null id are dropped, as defined by
  ``corpus.deduplicate_by_id``;
* extra columns never affect the result, regardless of their names;
* empty input produces an empty result with the usual schema.
"""
