"""Text corpus preprocessing for language model training.

The operators take and return DataFrames of documents with a ``text`` column and, where documents
must be identified, a ``doc_id``. Operators that add columns pass all others through and overwrite
any that share a name with an output column. Operators that return a separate report, such as the
licence scan, document this.

- ``main_text``: extract documents from web pages.
- ``quality``, ``toxicity``, ``language_model``: train on a corpus and score documents.
- ``near_duplicates``, ``fingerprints``, ``decontamination``: detect duplicated text.
- ``personal_data``, ``licenses``: detect content that must be excluded from training.
- ``fill_in_middle``, ``tokenizer``, ``sharding``: convert filtered documents to training input.
- ``manifest``: create an integrity manifest for a finished dataset and verify copies against it.

Operators that run Python UDFs need a small ``spark.sql.execution.arrow.maxBytesPerBatch``, which
``build_session`` configures. If it is unset, they set it to 4 MB and do not restore it, because
their results are evaluated lazily.
"""

from ratinglab.session import register_pickle_by_value

register_pickle_by_value(__name__)
