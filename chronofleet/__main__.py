from chronofleet.cli import main

main()
