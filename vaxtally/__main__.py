from vaxtally.cli import main

main()
