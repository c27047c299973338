"""Operations on text corpora for preparing training data.

Every module works on a DataFrame of documents (``doc_id``, ``text``, ``lang``,
``source``, ...), web pages or embedding vectors:

* :mod:`mixing` -- how many copies of each document a weighted mix takes
* :mod:`quality` -- quality features and thresholds that adapt to each source
* :mod:`warc` -- web archives compressed with a dictionary of their own
* :mod:`secret_scan` -- secret findings kept in an incremental ledger
* :mod:`substring_dedup` -- removal of word sequences that occur more than once
* :mod:`nearest` -- approximate nearest neighbours of embedding vectors
* :mod:`tokens` -- token counts and ids of whole texts, however long
* :mod:`lm_scoring` -- likeness to good documents by the losses of two n-gram models
* :mod:`jaccard_join` -- groups of near-duplicate documents
* :mod:`packing` -- documents packed into training sequences
* :mod:`queries` -- each of these applied to whole tables
"""
