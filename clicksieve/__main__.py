from clicksieve.cli import main

main()
