"""Text preprocessing for language model training: filtering, deduplication, packing, and conversation processing.

Documents are rows with an integer ``doc_id`` and a ``text``; pages have ``page_id``, ``url`` and ``html``. Operators
that add columns overwrite existing columns of the same name and preserve the rest. Each text is loaded in full and
must fit in a task's memory, allowing tens of bytes of working memory per input byte. Intermediate results are written
to ``spark.checkpoint.dir``, so losing an executor only requires rerunning its in-flight tasks.
"""

from tapelake.session import register_pickle_by_value

register_pickle_by_value(__name__)
