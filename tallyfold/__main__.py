from tallyfold.cli import main

main()
