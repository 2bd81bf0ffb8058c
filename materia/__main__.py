import sys

from materia.cli import main

sys.exit(main())
