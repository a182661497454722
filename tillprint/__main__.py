import sys

from tillprint.cli import main

sys.exit(main())
