"""The models that jobs call from inside tasks, and deterministic stand-ins for them.

A model is any picklable callable with one of the signatures below. One that is expensive to set
up should do so on its first call, which happens on an executor.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from pkgutil import resolve_name

from numpy.typing import ArrayLike

# Texts to one vector each.
Encoder = Callable[[Sequence[str]], ArrayLike]
# A text to the (base form, word class) of each of its words.
Analyzer = Callable[[str], Iterable[tuple[str, str]]]
# A prompt to a reply.
TextModel = Callable[[str], str]
# Messages, each with ``speaker``, ``message`` and ``image_url``, to a reply.
ChatModel = Callable[[Sequence[Mapping[str, str | None]]], str]
# A picture, as a data URL, to a description.
ImageModel = Callable[[str], str]


def named_model(name: str) -> Callable:
    """The model called ``package.module:name``. A class is made into one without arguments."""
    model = resolve_name(name)
    return model() if isinstance(model, type) else model
