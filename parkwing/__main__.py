import sys

from parkwing.cli import main

sys.exit(main())
