import sys

from aisleflow.cli import main

sys.exit(main())
