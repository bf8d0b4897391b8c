from wakemap.cli import main

main()
