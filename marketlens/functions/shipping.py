"""Makes the package's Python task functions runnable on executors that lack the package.

Functions used inside Arrow batch and pandas functions are pickled by value, together with the
package modules they call, so a session needs no ``--py-files`` to run them. Where the package
is installed on the executors this only makes the pickled functions larger.
"""

from __future__ import annotations

import sys

_done = False


def ship_by_value() -> None:
    global _done
    if _done:
        return
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules["marketlens"])
    _done = True
