"""Text preprocessing for language models: filter, deduplicate, archive, tokenize and pack a corpus.

Nothing else in the library depends on this package.
"""

from wardlens.runtime.parallel import register_pickle_by_value

register_pickle_by_value(__name__)
