"""``python -m keyfold <job> ...`` runs a whole text job; see :mod:`keyfold.cli`."""

from keyfold.cli import main

main()
