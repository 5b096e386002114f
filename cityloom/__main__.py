import sys

from cityloom.cli import main

sys.exit(main())
