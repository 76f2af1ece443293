"""``python -m socialframe <job> ...`` runs a batch or streaming job (see ``socialframe.jobs``)."""

import sys

from socialframe.jobs import main

sys.exit(main())
