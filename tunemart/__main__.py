from tunemart.cli import main

raise SystemExit(main())
