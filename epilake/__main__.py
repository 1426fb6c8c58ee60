from epilake.cli import main

main()
