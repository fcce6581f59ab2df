"""Every module of the library imports on its own."""

from __future__ import annotations

import importlib
import pkgutil

import ledgerline


def test_every_module_imports():
    names = [m.name for m in pkgutil.walk_packages(ledgerline.__path__, "ledgerline.")]
    assert len(names) > 15
    for name in names:
        if name != "ledgerline.__main__":
            importlib.import_module(name)
